-- uses: run_folders
-- As JSON text, a quoted number keeps its quotes and so fails the cast.
WITH runs AS (
    SELECT deployment, model_version, published_at,
           CAST(json_extract(record, ['$.dataset.raw_rows', '$.dataset.processed_rows']) AS VARCHAR[]) AS counts,
           CAST(json_extract(record, [
               '$.metrics.test_rmse', '$.metrics.test_mae', '$.metrics.test_mape', '$.metrics.test_r2',
               '$.metrics.under_10', '$.metrics.under_30'
           ]) AS VARCHAR[]) AS figures
    FROM run_folders
    WHERE state = 'complete'
)
SELECT deployment, model_version, published_at,
       TRY_CAST(regexp_extract(counts[1], '^-?[0-9]+$') AS BIGINT) AS raw_rows,
       TRY_CAST(regexp_extract(counts[2], '^-?[0-9]+$') AS BIGINT) AS processed_rows,
       TRY_CAST(figures[1] AS DOUBLE) AS test_rmse, TRY_CAST(figures[2] AS DOUBLE) AS test_mae,
       TRY_CAST(figures[3] AS DOUBLE) AS test_mape, TRY_CAST(figures[4] AS DOUBLE) AS test_r2,
       TRY_CAST(figures[5] AS DOUBLE) AS under_10, TRY_CAST(figures[6] AS DOUBLE) AS under_30,
       lag(model_version) OVER by_age AS previous_version,
       test_rmse / nullif(lag(test_rmse) OVER by_age, 0) AS rmse_ratio
FROM runs
WINDOW by_age AS (PARTITION BY deployment ORDER BY model_version)
