-- uses: dataset_summary, split_summary, fallback_mean_metrics
SELECT '20240410T120000' AS model_version, '2024-04-10T12:00:00+09:00' AS trained_at,
       'area,weekday,hour,mean_minutes' AS feature_columns, 'area,weekday,hour' AS categorical_features,
       '16,17,18,19,20,21,22,23,0,1,2,3' AS allowed_hours, 'Q2,Q3' AS quartiles_kept,
       raw_rows, processed_rows, unique_sector_count,
       a.row_count AS train_rows, a.min_ts AS train_min_ts, a.max_ts AS train_max_ts,
       b.row_count AS valid_rows, b.min_ts AS valid_min_ts, b.max_ts AS valid_max_ts,
       c.row_count AS test_rows, c.min_ts AS test_min_ts, c.max_ts AS test_max_ts,
       rmse AS test_rmse, mae AS test_mae, mape AS test_mape, r2 AS test_r2, under_10, under_30
FROM dataset_summary
JOIN split_summary a ON a.split = 'train'
JOIN split_summary b ON b.split = 'valid'
JOIN split_summary c ON c.split = 'test'
JOIN fallback_mean_metrics m ON m.split = 'test'
