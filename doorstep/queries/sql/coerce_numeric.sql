-- uses: parsed_depot_rows
SELECT item_id, weekday, hour, service_minutes, parsed_weekday, parsed_hour, parsed_service_minutes
FROM parsed_depot_rows
