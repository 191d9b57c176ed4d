WITH distinct_rows AS (
    SELECT DISTINCT * FROM delivery_items
), totals AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (item_id IS NULL) AS no_item,
           count(*) FILTER (driver_id IS NULL) AS no_driver,
           count(*) FILTER (route_id IS NULL) AS no_route,
           count(*) FILTER (sector_code IS NULL) AS no_sector,
           count(*) FILTER (box_assigned_at IS NULL) AS no_assignment,
           count(*) FILTER (status = 'DELIVERY_COMPLETE' AND delivery_completed_at IS NULL) AS complete_without_time,
           count(*) FILTER (status = 'DELIVERY_COMPLETE' AND delivery_failed_at IS NOT NULL) AS complete_and_failed,
           count(*) FILTER (delivery_completed_at < box_assigned_at) AS completed_before_assigned,
           count(*) FILTER (delivery_completed_at > TIMESTAMP '2024-04-10 03:00:00') AS completed_in_future,
           count(*) - (SELECT count(*) FROM distinct_rows) AS repeated_row,
           count(*) FILTER (item_id IN (SELECT item_id FROM distinct_rows GROUP BY item_id HAVING count(*) > 1))
               AS conflicting_item
    FROM delivery_items
)
SELECT check_name, failing_rows, total_rows
FROM totals UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
