-- uses: completions
SELECT item_id, driver_id, route_id, sector_code, area, completed_at, weekday, hour,
       lag(completed_at) OVER (
           PARTITION BY route_id
           ORDER BY completed_at, item_id NULLS FIRST, driver_id NULLS FIRST, sector_code NULLS FIRST
       ) AS previous_at,
       date_sub('second', previous_at, completed_at) AS gap_seconds,
       date_sub('minute', previous_at, completed_at) AS service_minutes
FROM completions
