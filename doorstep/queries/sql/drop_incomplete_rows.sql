-- uses: parsed_depot_rows
SELECT item_id, area, route_id, completed_at, weekday, hour, service_minutes
FROM parsed_depot_rows
WHERE parsed_completed_at IS NOT NULL AND area IS NOT NULL
  AND weekday IS NOT NULL AND hour IS NOT NULL AND service_minutes IS NOT NULL
