-- uses: training_set
SELECT split, avg(abs(service_minutes - mean_minutes)) AS mae FROM training_set GROUP BY split
