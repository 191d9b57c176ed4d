-- uses: filter_valid_ranges
SELECT area, hour, count(*) AS row_count, avg(service_minutes) AS mean_minutes, max(completed_at) AS last_completed_at
FROM filter_valid_ranges
GROUP BY area, hour
