-- uses: route_gaps
WITH stops AS (
    SELECT route_id, stop_no, count(*) AS item_count, min(completed_at) AS first_at, max(completed_at) AS last_at
    FROM (
        SELECT route_id, completed_at,
               count(*) FILTER (gap_seconds IS NULL OR gap_seconds >= 60)
                   OVER (PARTITION BY route_id ORDER BY completed_at) AS stop_no
        FROM route_gaps
        WHERE route_id IS NOT NULL
    )
    GROUP BY route_id, stop_no
)
SELECT *, date_sub('second', lag(last_at) OVER (PARTITION BY route_id ORDER BY stop_no), last_at) AS stop_seconds
FROM stops
