-- uses: training_set, encode_categories
WITH codes AS (
    SELECT feature, category, CAST(coalesce(code, count(code) OVER (PARTITION BY feature)) AS DOUBLE) AS code
    FROM encode_categories
)
SELECT position, split, a.code AS area_code, w.code AS weekday_code, h.code AS hour_code,
       mean_minutes, service_minutes
FROM training_set
JOIN codes a ON a.feature = 'area' AND a.category = area
JOIN codes w ON w.feature = 'weekday' AND w.category = CAST(weekday AS VARCHAR)
JOIN codes h ON h.feature = 'hour' AND h.category = CAST(hour AS VARCHAR)
