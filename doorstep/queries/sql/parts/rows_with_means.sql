-- uses: split_rows, mean_by_area_block, mean_by_area, mean_by_block, mean_global
SELECT r.*,
       coalesce(ab.mean_minutes, a.mean_minutes, b.mean_minutes, (SELECT mean_minutes FROM mean_global))
           AS mean_minutes,
       CASE WHEN ab.row_count > 0 THEN 'area_block'
            WHEN a.row_count > 0 THEN 'area'
            WHEN b.row_count > 0 THEN 'block'
            ELSE 'global' END AS level
FROM split_rows r
LEFT JOIN mean_by_area_block ab ON ab.area = r.area AND ab.hour = r.hour
LEFT JOIN mean_by_area a ON a.area = r.area
LEFT JOIN mean_by_block b ON b.hour = r.hour
