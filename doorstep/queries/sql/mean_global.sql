-- uses: split_rows
SELECT count(*) AS row_count, avg(service_minutes) AS mean_minutes FROM split_rows WHERE split = 'train'
