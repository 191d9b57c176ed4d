-- uses: stream_item_upsert
SELECT driver_id, CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS assign_date,
       count(*) AS daily_volume, count(*) BETWEEN 5 AND 70 AS in_band
FROM stream_item_upsert
WHERE driver_id IS NOT NULL AND box_assigned_at IS NOT NULL
GROUP BY driver_id, assign_date
