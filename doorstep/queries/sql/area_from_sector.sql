-- uses: item_rows
SELECT item_id, sector_code, area FROM item_rows
