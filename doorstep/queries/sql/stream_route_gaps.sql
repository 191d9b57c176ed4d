-- uses: completions
SELECT route_id, item_id, completed_at,
       lag(completed_at) OVER (PARTITION BY route_id ORDER BY completed_at, item_id NULLS FIRST) AS previous_at,
       date_sub('minute', previous_at, completed_at) AS service_minutes
FROM completions
