-- uses: parsed_depot_rows
SELECT item_id, area, route_id, completed_at, weekday, hour, service_minutes, reason
FROM parsed_depot_rows
WHERE reason IS NOT NULL
