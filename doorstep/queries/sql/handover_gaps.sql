-- uses: completions
SELECT area, count(*) AS row_count,
       count(*) FILTER (same_driver) AS own_rows, count(*) FILTER (NOT same_driver) AS handover_rows,
       avg(y) FILTER (same_driver) AS own_minutes, avg(y) FILTER (NOT same_driver) AS handover_minutes
FROM (
    SELECT area, driver_id = lag(driver_id) OVER route AS same_driver,
           date_sub('minute', lag(completed_at) OVER route, completed_at) AS y
    FROM completions
    WINDOW route AS (
        PARTITION BY route_id
        ORDER BY completed_at, item_id NULLS FIRST, driver_id NULLS FIRST, sector_code NULLS FIRST
    )
)
WHERE area IS NOT NULL AND y BETWEEN 1 AND 20
GROUP BY area
