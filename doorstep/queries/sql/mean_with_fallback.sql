-- uses: join_area_block_mean, join_area_mean, join_block_mean, mean_global
SELECT stop_id, s.area, s.hour, area_block_mean, area_mean, block_mean,
       coalesce(area_block_mean, area_mean, block_mean, (SELECT mean_minutes FROM mean_global)) AS mean_minutes,
       CASE WHEN area_block_mean IS NOT NULL THEN 'area_block'
            WHEN area_mean IS NOT NULL THEN 'area'
            WHEN block_mean IS NOT NULL THEN 'block'
            ELSE 'global' END AS level
FROM join_area_block_mean s JOIN join_area_mean USING (stop_id) JOIN join_block_mean USING (stop_id)
