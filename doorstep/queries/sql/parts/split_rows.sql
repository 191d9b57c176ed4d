-- uses: usable_extract
SELECT * REPLACE (CAST(service_minutes AS DOUBLE) AS service_minutes),
       CASE WHEN position < floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN position < floor(n * 0.8::DOUBLE) THEN 'valid'
            ELSE 'test' END AS split
FROM (
    SELECT *,
           count(*) OVER () AS n,
           row_number() OVER (
               ORDER BY completed_at, item_id NULLS FIRST, route_id NULLS FIRST, area, service_minutes
           ) - 1 AS position
    FROM usable_extract
    WHERE service_minutes > (SELECT quantile_cont(service_minutes, 0.25) FROM usable_extract)
      AND service_minutes <= (SELECT quantile_cont(service_minutes, 0.75) FROM usable_extract)
)
