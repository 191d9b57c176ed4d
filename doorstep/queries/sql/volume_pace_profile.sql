-- uses: completions, daily_driver_volume
WITH worked_days AS (
    SELECT * FROM daily_driver_volume WHERE driver_id IS NOT NULL AND daily_volume >= 1
), kept AS (
    SELECT driver_id, assign_date, date_sub('minute', lag(completed_at) OVER route, completed_at) AS y
    FROM completions JOIN worked_days USING (driver_id, assign_date)
    WHERE completed_at >= TIMESTAMP '2024-01-11 03:00:00' AND route_type <> 'EXCLUDED'
    WINDOW route AS (
        PARTITION BY route_id ORDER BY completed_at, item_id NULLS FIRST, area NULLS FIRST, driver_id, box_assigned_at
    )
    QUALIFY y BETWEEN 1 AND 20 AND (hour >= 16 OR hour <= 3)
)
SELECT daily_volume, count(DISTINCT (driver_id, assign_date)) AS driver_days,
       count(y) AS row_count, avg(y) AS mean_minutes
FROM worked_days LEFT JOIN kept USING (driver_id, assign_date)
GROUP BY daily_volume
