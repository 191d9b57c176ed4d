-- uses: eligible_gaps
SELECT item_id, route_id, completed_at, previous_at FROM eligible_gaps
