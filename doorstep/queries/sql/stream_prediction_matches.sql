-- uses: completions
SELECT prediction_id, completed_at, p.item_id, served_at, date_sub('second', served_at, completed_at) AS lead_seconds
FROM (SELECT DISTINCT prediction_id, item_id, served_at FROM served_predictions) p
LEFT JOIN (SELECT DISTINCT item_id, completed_at FROM completions) c
       ON c.item_id = p.item_id AND completed_at BETWEEN served_at AND served_at + INTERVAL 24 HOUR
