-- uses: item_rows
SELECT driver_id, assign_date, count(item_id) AS daily_volume, daily_volume BETWEEN 5 AND 70 AS in_band
FROM item_rows
WHERE box_assigned_at >= TIMESTAMP '2024-01-11 03:00:00'
GROUP BY driver_id, assign_date
