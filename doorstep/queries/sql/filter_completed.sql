SELECT * FROM delivery_items
WHERE status = 'DELIVERY_COMPLETE' AND delivery_completed_at IS NOT NULL AND delivery_failed_at IS NULL
