-- uses: mean_by_block
SELECT stop_id, area, hour, mean_minutes AS block_mean FROM planned_stops LEFT JOIN mean_by_block USING (hour)
