-- uses: delivery_quotes
SELECT deployment, CAST(least(greatest(floor(quoted_minutes), 0), 20) AS INTEGER) AS quote_bucket,
       count(*) AS row_count, avg(quoted_minutes) AS mean_quoted, avg(service_minutes) AS mean_actual,
       quantile_cont(service_minutes, 0.5) AS median_actual,
       count(*) FILTER (service_minutes > quoted_minutes) AS overrun_rows
FROM delivery_quotes
GROUP BY deployment, quote_bucket
