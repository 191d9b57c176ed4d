-- uses: rows_with_means
SELECT split, level, count(*) AS row_count, count(DISTINCT area) AS area_count,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
       sqrt(avg(pow(service_minutes - mean_minutes, 2))) AS rmse
FROM rows_with_means
GROUP BY split, level
