-- uses: mean_by_area
SELECT stop_id, area, hour, mean_minutes AS area_mean FROM planned_stops LEFT JOIN mean_by_area USING (area)
