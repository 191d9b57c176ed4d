-- uses: drop_incomplete_rows, filter_valid_ranges, filter_middle_quartiles
SELECT 1 AS step_no, 'drop_incomplete' AS step,
       (SELECT count(*) FROM extract_rows) AS rows_before,
       (SELECT count(*) FROM drop_incomplete_rows) AS rows_after
UNION ALL
SELECT 2, 'valid_ranges', (SELECT count(*) FROM drop_incomplete_rows), (SELECT count(*) FROM filter_valid_ranges)
UNION ALL
SELECT 3, 'middle_quartiles',
       (SELECT count(*) FROM filter_valid_ranges), (SELECT count(*) FROM filter_middle_quartiles)
