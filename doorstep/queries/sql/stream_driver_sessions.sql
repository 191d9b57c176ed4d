-- uses: completions
WITH paused AS (
    SELECT driver_id, completed_at,
           date_sub('minute', lag(completed_at) OVER (PARTITION BY driver_id ORDER BY completed_at), completed_at)
               AS pause
    FROM completions
    WHERE driver_id IS NOT NULL
)
SELECT driver_id, min(completed_at) AS first_at, max(completed_at) AS last_at, count(*) AS item_count,
       date_sub('microsecond', first_at, last_at) / 60e6 / nullif(item_count - 1, 0) AS minutes_per_item
FROM (
    SELECT *, count(*) FILTER (pause >= 21) OVER (PARTITION BY driver_id ORDER BY completed_at) AS session_no
    FROM paused
)
GROUP BY driver_id, session_no
