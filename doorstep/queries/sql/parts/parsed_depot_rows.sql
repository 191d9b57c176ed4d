WITH trimmed AS (
    SELECT *,
           trim(completed_at, ' ') AS t, trim(weekday, ' ') AS w,
           trim(hour, ' ') AS h, trim(service_minutes, ' ') AS m,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?' AS time_form,
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number_form
    FROM extract_rows
)
SELECT item_id, area, route_id, completed_at, weekday, hour, service_minutes,
       CASE WHEN regexp_full_match(t, time_form) AND t >= '0001' THEN TRY_CAST(t AS TIMESTAMP) END
           AS parsed_completed_at,
       CASE WHEN regexp_full_match(w, number_form) THEN TRY_CAST(w AS DOUBLE) END AS parsed_weekday,
       CASE WHEN regexp_full_match(h, number_form) THEN TRY_CAST(h AS DOUBLE) END AS parsed_hour,
       CASE WHEN regexp_full_match(m, number_form) THEN TRY_CAST(m AS DOUBLE) END AS parsed_service_minutes,
       CASE WHEN parsed_completed_at IS NULL THEN 'bad_time'
            WHEN area IS NULL THEN 'no_area'
            WHEN parsed_weekday IS NULL THEN 'bad_weekday'
            WHEN parsed_hour IS NULL THEN 'bad_hour'
            WHEN parsed_service_minutes IS NULL THEN 'bad_minutes'
            WHEN parsed_service_minutes <= 0 OR parsed_service_minutes > 20 THEN 'minutes_range'
            WHEN parsed_weekday < 0 OR parsed_weekday > 6 THEN 'weekday_range'
            WHEN parsed_hour NOT IN (16, 17, 18, 19, 20, 21, 22, 23, 0, 1, 2, 3) THEN 'outside_hours' END AS reason
FROM trimmed
