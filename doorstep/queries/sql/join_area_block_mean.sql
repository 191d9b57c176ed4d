-- uses: mean_by_area_block
SELECT stop_id, area, hour, mean_minutes AS area_block_mean
FROM planned_stops LEFT JOIN mean_by_area_block USING (area, hour)
