-- uses: fallback_mean_metrics
SELECT CASE WHEN figure LIKE 'under%' THEN figure ELSE split || '_' || figure END AS metric, value
FROM fallback_mean_metrics UNPIVOT (value FOR figure IN (rmse, mae, mape, r2, under_10, under_30))
