-- uses: usable_gaps
WITH sectors AS (
    SELECT area, sector_code, count(*) AS row_count, sum(service_minutes) / count(*) AS sector_mean
    FROM usable_gaps
    GROUP BY area, sector_code
), areas AS (
    SELECT area, avg(service_minutes) AS area_mean FROM usable_gaps GROUP BY area
)
SELECT area,
       CAST(row_number() OVER (PARTITION BY area ORDER BY sector_mean DESC, sector_code) AS INTEGER) AS sector_rank,
       sector_code, row_count, sector_mean, area_mean
FROM sectors JOIN areas USING (area)
WHERE row_count >= 10
QUALIFY sector_rank <= 3
