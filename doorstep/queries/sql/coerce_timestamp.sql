-- uses: parsed_depot_rows
SELECT item_id, completed_at, parsed_completed_at FROM parsed_depot_rows
