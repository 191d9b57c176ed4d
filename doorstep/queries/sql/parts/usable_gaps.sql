-- uses: route_gaps
SELECT *, CAST(completed_at + INTERVAL 9 HOUR AS DATE) AS local_date
FROM route_gaps
WHERE area IS NOT NULL AND service_minutes BETWEEN 1 AND 20
