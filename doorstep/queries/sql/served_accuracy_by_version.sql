-- uses: delivery_quotes
SELECT deployment, model_version, count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mae,
       avg(miss / service_minutes) * 100 AS mape,
       CASE WHEN min(service_minutes) < max(service_minutes) THEN 1 - avg(miss * miss) / var_pop(service_minutes)
            WHEN max(miss) = 0 THEN 1
            ELSE 0 END AS r2,
       count(*) FILTER (miss / service_minutes * 100 <= 10) / count(*) * 100 AS under_10,
       count(*) FILTER (miss / service_minutes * 100 <= 30) / count(*) * 100 AS under_30
FROM delivery_quotes
GROUP BY deployment, model_version
