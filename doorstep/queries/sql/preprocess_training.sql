-- uses: filter_middle_quartiles, hour_labels
SELECT row_number() OVER (
           ORDER BY completed_at, item_id NULLS FIRST, route_id NULLS FIRST, area, weekday, hour, service_minutes
       ) - 1 AS position,
       *
FROM filter_middle_quartiles JOIN hour_labels USING (hour)
