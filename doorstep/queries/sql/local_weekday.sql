-- uses: item_rows
SELECT item_id, delivery_completed_at, weekday FROM item_rows
