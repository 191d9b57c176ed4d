-- uses: training_set
SELECT split, avg(abs(service_minutes - mean_minutes) / service_minutes) * 100 AS mape
FROM training_set
GROUP BY split
