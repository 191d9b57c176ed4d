-- uses: usable_gaps
SELECT area, local_date, count(*) AS row_count, avg(service_minutes) AS day_mean,
       sum(sum(service_minutes)) OVER one_week / sum(count(*)) OVER one_week AS mean_7d,
       sum(sum(service_minutes)) OVER four_weeks / sum(count(*)) OVER four_weeks AS mean_28d
FROM usable_gaps
GROUP BY area, local_date
WINDOW one_week AS (PARTITION BY area ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING),
       four_weeks AS (PARTITION BY area ORDER BY local_date RANGE INTERVAL 27 DAY PRECEDING)
