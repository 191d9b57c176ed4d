-- uses: completions, driver_volume_band
SELECT *,
       lag(completed_at) OVER (
           PARTITION BY route_id ORDER BY completed_at, item_id NULLS FIRST, area NULLS FIRST
       ) AS previous_at,
       date_sub('minute', previous_at, completed_at) AS service_minutes
FROM completions JOIN driver_volume_band USING (driver_id, assign_date)
WHERE completed_at >= TIMESTAMP '2024-01-11 03:00:00' AND route_type <> 'EXCLUDED'
