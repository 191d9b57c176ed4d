-- uses: item_rows
SELECT assign_date, count(*) AS row_count, count(DISTINCT item_id) AS distinct_items,
       count(DISTINCT driver_id) AS distinct_drivers, count(DISTINCT route_id) AS distinct_routes,
       min(completed_at) AS first_completed_at, max(completed_at) AS last_completed_at
FROM item_rows
GROUP BY assign_date
