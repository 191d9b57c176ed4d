-- uses: mean_by_area_block, mean_by_area, mean_by_block, mean_global, hour_labels
SELECT level, area, hour, time_block, row_count, mean_minutes
FROM (
    SELECT 'area_block' AS level, * FROM mean_by_area_block
    UNION ALL BY NAME SELECT 'area' AS level, * FROM mean_by_area
    UNION ALL BY NAME SELECT 'block' AS level, * FROM mean_by_block
    UNION ALL BY NAME SELECT 'global' AS level, * FROM mean_global
)
LEFT JOIN hour_labels USING (hour)
