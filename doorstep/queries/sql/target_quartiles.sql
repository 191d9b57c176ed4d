-- uses: quartile_label
SELECT target_quartile,
       (SELECT quantile_cont(service_minutes, [0.25, 0.5, 0.75]) FROM quartile_label)[number] AS upper_cut,
       count(service_minutes) AS row_count, min(service_minutes) AS min_minutes,
       max(service_minutes) AS max_minutes, avg(service_minutes) AS mean_minutes
FROM (VALUES ('Q1', 1), ('Q2', 2), ('Q3', 3), ('Q4', 4)) AS quartiles (target_quartile, number)
LEFT JOIN quartile_label USING (target_quartile)
GROUP BY target_quartile, number
