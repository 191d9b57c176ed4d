-- uses: usable_extract
WITH periods AS (
    SELECT area, service_minutes AS y, completed_at >= TIMESTAMP '2024-03-27 03:00:00' AS recent FROM usable_extract
), differences AS (
    SELECT area,
           abs(avg(CAST(y <= m AS INTEGER)) FILTER (recent) - avg(CAST(y <= m AS INTEGER)) FILTER (NOT recent)) AS d
    FROM (SELECT *, unnest(generate_series(1, 20)) AS m FROM periods)
    GROUP BY area, m
)
SELECT area, count(*) FILTER (NOT recent) AS earlier_rows, count(*) FILTER (recent) AS recent_rows,
       avg(y) FILTER (NOT recent) AS earlier_mean, avg(y) FILTER (recent) AS recent_mean,
       (SELECT max(d) FROM differences WHERE differences.area = periods.area) AS distance
FROM periods
GROUP BY area
