-- uses: mean_with_fallback
WITH legs AS (
    SELECT stop_id, route_id, stop_seq, departs_at,
           greatest(coalesce(travel_seconds, 0), 0) / 60 AS travel,
           mean_minutes * greatest(coalesce(item_count, 1), 0) AS stop_minutes
    FROM planned_stops JOIN mean_with_fallback USING (stop_id)
    WHERE route_id IS NOT NULL
)
SELECT stop_id, route_id, CAST(row_number() OVER route AS INTEGER) AS stop_no,
       min(departs_at) OVER (PARTITION BY route_id) AS route_departs_at, stop_minutes,
       sum(travel + stop_minutes) OVER route - stop_minutes AS arrival_minutes,
       sum(travel + stop_minutes) OVER route AS finish_minutes
FROM legs
WINDOW route AS (PARTITION BY route_id ORDER BY stop_seq NULLS LAST, stop_id)
