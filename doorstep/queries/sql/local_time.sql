SELECT item_id, delivery_completed_at, delivery_completed_at + INTERVAL 9 HOUR AS local_time FROM delivery_items
