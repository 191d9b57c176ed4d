-- uses: eligible_gaps
SELECT item_id, area, route_id, completed_at, weekday, hour, service_minutes
FROM eligible_gaps
WHERE previous_at IS NOT NULL
