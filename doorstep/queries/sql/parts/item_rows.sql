-- The items with their area, their local assignment date and the local weekday and hour of their completion.
SELECT *,
       regexp_replace(sector_code, '[0-9]', '', 'g') AS area,
       CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS assign_date,
       delivery_completed_at AS completed_at,
       CAST(isodow(delivery_completed_at + INTERVAL 9 HOUR) - 1 AS INTEGER) AS weekday,
       CAST(hour(delivery_completed_at + INTERVAL 9 HOUR) AS INTEGER) AS hour
FROM delivery_items
