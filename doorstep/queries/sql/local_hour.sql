-- uses: item_rows
SELECT item_id, delivery_completed_at, hour FROM item_rows
