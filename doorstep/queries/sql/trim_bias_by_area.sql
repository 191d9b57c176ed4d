-- uses: usable_extract
SELECT area, count(*) FILTER (y <= q1) AS below_rows, count(*) FILTER (y > q1 AND y <= q3) AS kept_rows,
       count(*) FILTER (y > q3) AS above_rows, avg(y) AS mean_all, avg(y) FILTER (y > q1 AND y <= q3) AS mean_kept
FROM (
    SELECT area, service_minutes AS y,
           quantile_cont(service_minutes, 0.25) OVER () AS q1, quantile_cont(service_minutes, 0.75) OVER () AS q3
    FROM usable_extract
)
GROUP BY area
