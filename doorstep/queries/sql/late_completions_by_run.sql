WITH first_reports AS (
    SELECT * FROM delivery_item_changes c
    WHERE item_id IS NOT NULL AND change_type <> 'DELETE'
      AND status = 'DELIVERY_COMPLETE' AND delivery_completed_at IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM delivery_items i
          WHERE i.item_id = c.item_id AND i.status = 'DELIVERY_COMPLETE' AND i.delivery_completed_at IS NOT NULL
      )
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY change_id) = 1
), run_starts AS (
    SELECT *, unnest(generate_series(
               CAST(least(delivery_completed_at, changed_at) AS DATE) + INTERVAL 3 HOUR,
               changed_at + INTERVAL 1 DAY, INTERVAL 1 DAY
           )) AS starts_at
    FROM first_reports
), per_item AS (
    SELECT CAST(min(starts_at) FILTER (starts_at >= changed_at) AS DATE) AS run_date,
           CAST(count(*) FILTER (starts_at >= delivery_completed_at AND starts_at < changed_at) AS INTEGER)
               AS runs_missed,
           greatest(max(date_sub('second', delivery_completed_at, changed_at)), 0) AS delay
    FROM run_starts
    GROUP BY item_id
)
SELECT run_date, runs_missed, count(*) AS item_count, max(delay) AS max_delay_seconds
FROM per_item
GROUP BY run_date, runs_missed
