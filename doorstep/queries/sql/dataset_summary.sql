-- uses: training_extract, split_rows
SELECT (SELECT count(*) FROM training_extract) AS raw_rows,
       count(*) AS processed_rows, count(DISTINCT area) AS unique_sector_count
FROM split_rows
