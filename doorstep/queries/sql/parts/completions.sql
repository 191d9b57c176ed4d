-- uses: item_rows
SELECT * FROM item_rows
WHERE status = 'DELIVERY_COMPLETE' AND completed_at IS NOT NULL AND delivery_failed_at IS NULL
