-- uses: item_rows
SELECT item_id, box_assigned_at, assign_date FROM item_rows
