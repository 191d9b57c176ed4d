-- uses: rows_with_means
SELECT position, split, item_id, route_id, completed_at, area, weekday, hour, mean_minutes, service_minutes
FROM rows_with_means
