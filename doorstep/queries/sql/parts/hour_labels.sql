SELECT CAST(h AS INTEGER) AS hour,
       CASE WHEN h >= 16 THEN printf('오후%d-%d시', h - 12, h - 11)
            WHEN h = 0 THEN '오전12시-01시'
            WHEN h <= 3 THEN printf('오전%02d시-%02d시', h, h + 1) END AS time_block
FROM range(24) AS hours (h)
