-- uses: run_folders
WITH requests AS (
    SELECT p.deployment, CAST(p.served_at + INTERVAL 9 HOUR AS DATE) AS served_date,
           CASE WHEN p.model_version = max(r.model_version) THEN 'current'
                WHEN bool_or(p.model_version = r.model_version) THEN 'stale'
                ELSE 'unknown' END AS age
    FROM served_predictions p
    LEFT JOIN (SELECT * FROM run_folders WHERE state = 'complete') r
           ON r.deployment = p.deployment AND r.published_at <= p.served_at
    GROUP BY p.prediction_id, p.deployment, p.served_at, p.model_version
)
SELECT deployment, served_date, count(*) AS prediction_count, count(*) FILTER (age = 'current') AS current_count,
       count(*) FILTER (age = 'stale') AS stale_count, count(*) FILTER (age = 'unknown') AS unknown_count
FROM requests
GROUP BY deployment, served_date
