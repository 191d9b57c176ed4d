-- uses: usable_gaps
WITH deliveries AS (
    SELECT completed_at, area, hour, CAST(service_minutes AS DOUBLE) AS y FROM usable_gaps WHERE hour >= 16 OR hour <= 3
), runs AS (
    SELECT starts_at, unnest([7, 30, 90]) AS lookback_days
    FROM generate_series(TIMESTAMP '2024-03-27 03:00:00', TIMESTAMP '2024-04-09 03:00:00', INTERVAL 1 DAY) t (starts_at)
), history AS (
    SELECT *
    FROM runs JOIN deliveries ON completed_at >= starts_at - to_days(lookback_days) AND completed_at < starts_at
    WINDOW run AS (PARTITION BY starts_at, lookback_days)
    QUALIFY y > quantile_cont(y, 0.25) OVER run AND y <= quantile_cont(y, 0.75) OVER run
), both_periods AS (
    SELECT starts_at, lookback_days, area, hour, y AS known, NULL AS actual FROM history
    UNION ALL
    SELECT starts_at, lookback_days, area, hour, NULL, y
    FROM runs JOIN deliveries ON completed_at >= starts_at AND completed_at < starts_at + INTERVAL 24 HOUR
), predicted AS (
    SELECT *,
           coalesce(avg(known) OVER (PARTITION BY starts_at, lookback_days, area, hour),
                    avg(known) OVER (PARTITION BY starts_at, lookback_days, area),
                    avg(known) OVER (PARTITION BY starts_at, lookback_days, hour),
                    avg(known) OVER (PARTITION BY starts_at, lookback_days)) AS p
    FROM both_periods
)
SELECT CAST(starts_at AS DATE) AS run_date, lookback_days, count(known) AS history_rows, count(actual) AS scored_rows,
       sqrt(avg(pow(actual - p, 2))) AS rmse, avg(abs(actual - p)) AS mae
FROM runs LEFT JOIN predicted USING (starts_at, lookback_days)
GROUP BY starts_at, lookback_days
