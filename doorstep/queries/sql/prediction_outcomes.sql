-- uses: delivery_quotes
SELECT item_id, completed_at, area, weekday, hour, service_minutes,
       deployment, prediction_id, model_version, served_at, quoted_minutes
FROM delivery_quotes
