SELECT regexp_replace(sector_code, '[0-9]', '', 'g') AS area,
       date_trunc('hour', reported_at + INTERVAL 9 HOUR) AS hour_start,
       count(DISTINCT item_id) FILTER (status = 'DELIVERY_COMPLETE') AS completed_items,
       count(DISTINCT item_id) FILTER (status = 'DELIVERY_FAILED') AS failed_items
FROM (
    SELECT *, CASE status WHEN 'DELIVERY_COMPLETE' THEN delivery_completed_at
                          WHEN 'DELIVERY_FAILED' THEN delivery_failed_at END AS reported_at
    FROM delivery_item_changes
)
WHERE item_id IS NOT NULL AND sector_code IS NOT NULL AND change_type <> 'DELETE' AND reported_at IS NOT NULL
GROUP BY area, hour_start
