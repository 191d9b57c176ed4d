-- uses: training_set
SELECT split,
       CASE WHEN min(y) < max(y) THEN 1 - avg(pow(y - p, 2)) / var_pop(y)
            WHEN bool_and(y = p) THEN 1
            ELSE 0 END AS r2
FROM (SELECT split, service_minutes AS y, mean_minutes AS p FROM training_set)
GROUP BY split
