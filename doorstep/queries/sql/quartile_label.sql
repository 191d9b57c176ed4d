-- uses: filter_valid_ranges
SELECT *,
       CASE WHEN service_minutes <= quantile_cont(service_minutes, 0.25) OVER () THEN 'Q1'
            WHEN service_minutes <= quantile_cont(service_minutes, 0.5) OVER () THEN 'Q2'
            WHEN service_minutes <= quantile_cont(service_minutes, 0.75) OVER () THEN 'Q3'
            ELSE 'Q4' END AS target_quartile
FROM filter_valid_ranges
