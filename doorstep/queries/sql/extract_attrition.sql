-- uses: item_rows, daily_driver_volume
WITH screened AS (
    SELECT route_id, completed_at, hour,
           CASE WHEN status IS DISTINCT FROM 'DELIVERY_COMPLETE' THEN 'not_complete'
                WHEN completed_at IS NULL THEN 'no_completion_time'
                WHEN delivery_failed_at IS NOT NULL THEN 'failed'
                WHEN route_type IS NULL OR route_type = 'EXCLUDED' THEN 'route_type'
                WHEN completed_at < TIMESTAMP '2024-01-11 03:00:00' THEN 'too_old'
                WHEN driver_id IS NULL OR box_assigned_at IS NULL THEN 'no_driver_day'
                WHEN coalesce(daily_volume, 0) < 5 THEN 'low_volume'
                WHEN daily_volume > 70 THEN 'high_volume' END AS removed_by
    FROM item_rows LEFT JOIN daily_driver_volume USING (driver_id, assign_date)
), classified AS (
    SELECT CASE WHEN removed_by IS NOT NULL THEN removed_by
                WHEN row_number() OVER (PARTITION BY removed_by, route_id ORDER BY completed_at) = 1
                    THEN 'first_on_route'
                WHEN hour BETWEEN 4 AND 15 THEN 'outside_hours'
                ELSE 'extracted' END AS fate
    FROM screened
)
SELECT outcome, count(fate) AS row_count
FROM unnest([
    'not_complete', 'no_completion_time', 'failed', 'route_type', 'too_old', 'no_driver_day',
    'low_volume', 'high_volume', 'first_on_route', 'outside_hours', 'extracted'
]) AS outcomes (outcome)
LEFT JOIN classified ON fate = outcome
GROUP BY outcome
