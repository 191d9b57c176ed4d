-- uses: item_rows, completions
WITH runs AS (
    SELECT as_of, as_of - INTERVAL 90 DAY AS cutoff
    FROM generate_series(TIMESTAMP '2024-04-04 03:00:00', TIMESTAMP '2024-04-10 03:00:00', INTERVAL 1 DAY) t (as_of)
), normal_days AS (
    SELECT as_of, cutoff, driver_id, assign_date
    FROM runs JOIN item_rows ON box_assigned_at BETWEEN cutoff AND as_of
    GROUP BY as_of, cutoff, driver_id, assign_date
    HAVING count(item_id) BETWEEN 5 AND 70
), extracts AS (
    SELECT as_of, item_id, route_id, area, completed_at,
           date_sub('minute', lag(completed_at) OVER route, completed_at) AS y
    FROM completions JOIN normal_days USING (driver_id, assign_date)
    WHERE route_type <> 'EXCLUDED' AND box_assigned_at <= as_of AND completed_at BETWEEN cutoff AND as_of
    WINDOW route AS (PARTITION BY as_of, route_id ORDER BY completed_at, item_id NULLS FIRST, area NULLS FIRST)
    QUALIFY y IS NOT NULL AND (hour >= 16 OR hour <= 3)
), usable AS (
    SELECT * FROM extracts WHERE area IS NOT NULL AND y BETWEEN 1 AND 20
), cuts AS (
    SELECT as_of, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM usable GROUP BY as_of
), trimmed AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY as_of ORDER BY completed_at, item_id NULLS FIRST, route_id NULLS FIRST, area, y
           ) <= floor(count(*) OVER (PARTITION BY as_of) * 0.7::DOUBLE) AS is_train
    FROM usable JOIN cuts USING (as_of)
    WHERE y > q1 AND y <= q3
)
SELECT strftime(r.as_of + INTERVAL 9 HOUR, '%Y%m%dT%H%M%S') AS model_version,
       (SELECT count(*) FROM extracts e WHERE e.as_of = r.as_of) AS raw_rows,
       count(y) AS processed_rows, count(DISTINCT area) AS unique_sector_count,
       count(*) FILTER (is_train) AS train_rows, c.q1, c.q3, avg(y) FILTER (is_train) AS global_mean
FROM runs r LEFT JOIN cuts c ON c.as_of = r.as_of LEFT JOIN trimmed t ON t.as_of = r.as_of
GROUP BY r.as_of, c.q1, c.q3
