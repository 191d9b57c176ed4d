-- uses: split_rows
WITH counts AS (
    SELECT feature, number, category,
           count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split <> 'train') AS later_rows
    FROM (
        SELECT split, 'area' AS feature, 0 AS number, area AS category FROM split_rows
        UNION ALL SELECT split, 'weekday', weekday, CAST(weekday AS VARCHAR) FROM split_rows
        UNION ALL SELECT split, 'hour', hour, CAST(hour AS VARCHAR) FROM split_rows
    )
    GROUP BY feature, number, category
)
SELECT feature, category,
       CASE WHEN train_rows > 0 THEN CAST(
           row_number() OVER (PARTITION BY feature, train_rows > 0 ORDER BY number, category) - 1 AS INTEGER
       ) END AS code,
       train_rows, later_rows
FROM counts
