-- uses: item_rows
SELECT key_kind, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM item_rows) AS total_rows
FROM (
    SELECT 'route' AS key_kind, CAST(route_id AS VARCHAR) AS key_value FROM item_rows
    UNION ALL SELECT 'driver', CAST(driver_id AS VARCHAR) FROM item_rows
    UNION ALL SELECT 'area', area FROM item_rows
)
WHERE key_value IS NOT NULL
GROUP BY key_kind, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM item_rows)
