-- uses: registry_audit
SELECT deployment, model_version, state, total_bytes, count(DISTINCT prediction_id) AS prediction_count,
       min(served_at) AS first_served_at, max(served_at) AS last_served_at
FROM registry_audit LEFT JOIN served_predictions USING (deployment, model_version)
GROUP BY deployment, model_version, state, total_bytes
