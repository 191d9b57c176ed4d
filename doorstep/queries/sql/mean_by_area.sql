-- uses: split_rows
SELECT area, count(*) AS row_count, avg(service_minutes) AS mean_minutes
FROM split_rows
WHERE split = 'train'
GROUP BY area
