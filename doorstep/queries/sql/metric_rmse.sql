-- uses: training_set
SELECT split, sqrt(avg(pow(service_minutes - mean_minutes, 2))) AS rmse FROM training_set GROUP BY split
