-- uses: usable_gaps
SELECT driver_id, count(*) AS row_count, count(DISTINCT local_date) AS active_days,
       CAST(sum(service_minutes) AS BIGINT) AS actual_minutes, sum(usual) AS expected_minutes,
       actual_minutes / expected_minutes AS pace_index
FROM (SELECT *, avg(service_minutes) OVER (PARTITION BY area, hour) AS usual FROM usable_gaps)
WHERE driver_id IS NOT NULL
GROUP BY driver_id
