-- uses: route_gaps
SELECT d.*, p.deployment, p.prediction_id, p.model_version, p.served_at, p.quoted_minutes,
       p.area AS expected_area, p.weekday AS expected_weekday, p.hour AS expected_hour,
       abs(d.service_minutes - p.quoted_minutes) AS miss
FROM (SELECT *, row_number() OVER () AS delivery_no FROM route_gaps WHERE service_minutes BETWEEN 1 AND 20) d
JOIN served_predictions p ON p.item_id = d.item_id AND p.served_at <= d.completed_at AND isfinite(p.quoted_minutes)
QUALIFY row_number() OVER (PARTITION BY delivery_no, deployment ORDER BY served_at DESC, prediction_id DESC) = 1
