-- uses: training_extract
SELECT * FROM training_extract WHERE area IS NOT NULL AND service_minutes BETWEEN 1 AND 20
