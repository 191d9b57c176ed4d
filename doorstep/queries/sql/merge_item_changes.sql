-- uses: last_changes
SELECT *, CAST(NULL AS BIGINT) AS change_id FROM delivery_items ANTI JOIN last_changes USING (item_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, changed_at) FROM last_changes WHERE change_type <> 'DELETE'
