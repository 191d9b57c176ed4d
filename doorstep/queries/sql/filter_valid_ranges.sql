-- uses: parsed_depot_rows
SELECT item_id, area, route_id, parsed_completed_at AS completed_at,
       CAST(floor(parsed_weekday) AS INTEGER) AS weekday, CAST(parsed_hour AS INTEGER) AS hour,
       parsed_service_minutes AS service_minutes
FROM parsed_depot_rows
WHERE reason IS NULL
