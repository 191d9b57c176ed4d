-- uses: last_changes
SELECT * EXCLUDE (change_id, change_type, changed_at), change_id, changed_at
FROM last_changes
WHERE change_type <> 'DELETE'
