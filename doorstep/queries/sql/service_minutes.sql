-- uses: route_gaps
SELECT item_id, previous_at, completed_at, service_minutes FROM route_gaps
