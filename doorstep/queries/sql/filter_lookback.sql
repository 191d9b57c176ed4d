SELECT * FROM delivery_items WHERE delivery_completed_at >= TIMESTAMP '2024-01-11 03:00:00'
