-- uses: hour_labels
SELECT stop_id, hour, time_block FROM planned_stops LEFT JOIN hour_labels USING (hour)
