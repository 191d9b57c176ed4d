-- uses: delivery_quotes
SELECT CAST(row_number() OVER (ORDER BY total_error DESC, area, hour) AS INTEGER) AS error_rank, *
FROM (
    SELECT area, hour, count(*) AS row_count, avg(service_minutes) AS mean_actual,
           avg(quoted_minutes) AS mean_quoted, round(sum(miss), 2) AS total_error
    FROM delivery_quotes
    WHERE deployment = 'prod' AND area IS NOT NULL
    GROUP BY area, hour
)
QUALIFY error_rank <= 20
