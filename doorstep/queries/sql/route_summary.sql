-- uses: route_gaps
WITH loads AS (
    SELECT route_id, count(*) AS row_count, count(delivery_failed_at) AS failed_rows,
           count(DISTINCT driver_id) AS driver_count
    FROM delivery_items
    WHERE route_id IS NOT NULL
    GROUP BY route_id
)
SELECT route_id, row_count, failed_rows, driver_count, count(completed_at) AS completed_rows,
       min(completed_at) AS first_at, max(completed_at) AS last_at,
       count(*) FILTER (service_minutes = 0) AS zero_gaps, count(*) FILTER (service_minutes > 20) AS long_gaps,
       quantile_cont(service_minutes, 0.5) FILTER (service_minutes BETWEEN 1 AND 20) AS median_minutes
FROM loads LEFT JOIN route_gaps USING (route_id)
GROUP BY route_id, row_count, failed_rows, driver_count
