-- Each item's change with the highest position in the log.
SELECT * FROM delivery_item_changes
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY change_id DESC) = 1
