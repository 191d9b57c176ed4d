-- uses: daily_driver_volume
SELECT driver_id, assign_date, daily_volume FROM daily_driver_volume WHERE in_band AND driver_id IS NOT NULL
