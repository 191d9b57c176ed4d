-- uses: preprocess_training
SELECT CASE WHEN position < floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN position < floor(n * 0.8::DOUBLE) THEN 'valid'
            ELSE 'test' END AS split,
       count(*) AS row_count, min(position) AS first_position, max(position) AS last_position,
       min(completed_at) AS min_ts, max(completed_at) AS max_ts,
       count(DISTINCT area) AS area_count, avg(service_minutes) AS mean_minutes
FROM (SELECT *, count(*) OVER () AS n FROM preprocess_training)
GROUP BY split
