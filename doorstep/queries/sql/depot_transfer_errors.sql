-- uses: filter_valid_ranges, mean_by_area_block, mean_by_area, mean_by_block, mean_global
WITH scored AS (
    SELECT r.area, ab.mean_minutes IS NULL AS fell_back,
           coalesce(ab.mean_minutes, a.mean_minutes, b.mean_minutes, (SELECT mean_minutes FROM mean_global))
               - service_minutes AS miss
    FROM filter_valid_ranges r
    LEFT JOIN mean_by_area_block ab ON ab.area = r.area AND ab.hour = r.hour
    LEFT JOIN mean_by_area a ON a.area = r.area
    LEFT JOIN mean_by_block b ON b.hour = r.hour
)
SELECT area, count(*) AS row_count, count(*) FILTER (fell_back) AS fallback_rows,
       avg(miss) AS bias, sqrt(avg(miss * miss)) AS rmse
FROM scored
GROUP BY area
