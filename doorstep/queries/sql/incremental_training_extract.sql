-- uses: training_extract
WITH decided AS (
    SELECT * FROM delivery_item_changes
    WHERE item_id IS NOT NULL AND changed_at <= TIMESTAMP '2024-04-11 03:00:00'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT *, regexp_replace(sector_code, '[0-9]', '', 'g') AS area, delivery_completed_at AS completed_at,
           CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS assign_date
    FROM (
        SELECT * FROM delivery_items ANTI JOIN decided USING (item_id)
        UNION ALL
        SELECT * EXCLUDE (change_id, change_type, changed_at) FROM decided WHERE change_type <> 'DELETE'
    )
), normal_days AS (
    SELECT driver_id, assign_date FROM merged
    WHERE box_assigned_at >= TIMESTAMP '2024-01-12 03:00:00'
    GROUP BY driver_id, assign_date
    HAVING count(item_id) BETWEEN 5 AND 70
), new_extract AS (
    SELECT item_id, area, route_id, completed_at,
           CAST(isodow(completed_at + INTERVAL 9 HOUR) - 1 AS INTEGER) AS weekday,
           CAST(hour(completed_at + INTERVAL 9 HOUR) AS INTEGER) AS hour,
           date_sub('minute', lag(completed_at) OVER route, completed_at) AS service_minutes
    FROM merged JOIN normal_days USING (driver_id, assign_date)
    WHERE status = 'DELIVERY_COMPLETE' AND delivery_failed_at IS NULL AND route_type <> 'EXCLUDED'
      AND completed_at >= TIMESTAMP '2024-01-12 03:00:00'
    WINDOW route AS (PARTITION BY route_id ORDER BY completed_at, item_id NULLS FIRST, area NULLS FIRST)
)
SELECT item_id, area, route_id, completed_at, weekday, hour, service_minutes, CAST(sum(copies) AS BIGINT) AS delta
FROM (
    SELECT *, 1 AS copies FROM new_extract WHERE service_minutes IS NOT NULL AND (hour >= 16 OR hour <= 3)
    UNION ALL
    SELECT *, -1 FROM training_extract
)
GROUP BY ALL
HAVING sum(copies) <> 0
