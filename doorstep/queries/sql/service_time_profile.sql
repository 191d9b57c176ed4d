-- uses: usable_extract
SELECT area, weekday, hour, count(*) AS row_count, count(DISTINCT route_id) AS route_count,
       avg(service_minutes) AS mean_minutes, stddev_samp(service_minutes) AS stddev_minutes,
       quantile_cont(service_minutes, 0.5) AS median_minutes, quantile_cont(service_minutes, 0.9) AS p90_minutes
FROM usable_extract
GROUP BY area, weekday, hour
