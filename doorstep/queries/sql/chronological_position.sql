-- uses: preprocess_training
SELECT position, item_id, completed_at FROM preprocess_training
