-- uses: delivery_quotes
SELECT deployment, area IS DISTINCT FROM expected_area AS area_differs,
       weekday IS DISTINCT FROM expected_weekday AS weekday_differs,
       hour IS DISTINCT FROM expected_hour AS hour_differs, count(*) AS row_count, avg(miss) AS mae
FROM delivery_quotes
GROUP BY ALL
