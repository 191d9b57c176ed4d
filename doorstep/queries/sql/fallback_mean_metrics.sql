-- uses: metric_rmse, metric_mae, metric_mape, metric_r2, metric_within_tolerance, split_summary
SELECT split, row_count, rmse, mae, mape, r2,
       CASE WHEN split = 'test' THEN under_10 END AS under_10,
       CASE WHEN split = 'test' THEN under_30 END AS under_30
FROM split_summary
JOIN metric_rmse USING (split)
JOIN metric_mae USING (split)
JOIN metric_mape USING (split)
JOIN metric_r2 USING (split)
JOIN metric_within_tolerance USING (split)
