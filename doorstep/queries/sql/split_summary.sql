-- uses: split_rows
SELECT split, count(*) AS row_count, min(completed_at) AS min_ts, max(completed_at) AS max_ts
FROM split_rows
GROUP BY split
