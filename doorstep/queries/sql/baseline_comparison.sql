-- uses: split_rows, usable_extract, mean_by_area_block, mean_by_area, mean_by_block, mean_global
WITH populations AS (
    SELECT 'test' AS population, area, hour, service_minutes AS y FROM split_rows WHERE split = 'test'
    UNION ALL
    SELECT 'untrimmed', area, hour, service_minutes
    FROM usable_extract
    WHERE completed_at >= (SELECT min(completed_at) FROM split_rows WHERE split = 'test')
), means AS (
    SELECT population, y, ab.mean_minutes AS by_both, a.mean_minutes AS by_area, b.mean_minutes AS by_hour,
           (SELECT mean_minutes FROM mean_global) AS overall
    FROM populations r
    LEFT JOIN mean_by_area_block ab ON ab.area = r.area AND ab.hour = r.hour
    LEFT JOIN mean_by_area a ON a.area = r.area
    LEFT JOIN mean_by_block b ON b.hour = r.hour
)
SELECT population, predictor, count(*) AS row_count, sqrt(avg(pow(y - p, 2))) AS rmse,
       avg(abs(y - p)) AS mae, avg(abs(y - p) / y) * 100 AS mape
FROM (
    SELECT population, y, 'global' AS predictor, overall AS p FROM means
    UNION ALL SELECT population, y, 'block', coalesce(by_hour, overall) FROM means
    UNION ALL SELECT population, y, 'area', coalesce(by_area, overall) FROM means
    UNION ALL SELECT population, y, 'fallback', coalesce(by_both, by_area, by_hour, overall) FROM means
)
GROUP BY population, predictor
