-- uses: training_set
SELECT split,
       count(*) FILTER (miss <= 10) / count(*) * 100 AS under_10,
       count(*) FILTER (miss <= 30) / count(*) * 100 AS under_30
FROM (SELECT split, abs(service_minutes - mean_minutes) / service_minutes * 100 AS miss FROM training_set)
GROUP BY split
