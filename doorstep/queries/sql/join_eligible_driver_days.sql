-- uses: driver_volume_band
SELECT i.*
FROM delivery_items i
JOIN driver_volume_band d
  ON d.driver_id = i.driver_id AND d.assign_date = CAST(i.box_assigned_at + INTERVAL 9 HOUR AS DATE)
