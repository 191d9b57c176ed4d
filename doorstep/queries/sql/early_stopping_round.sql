WITH measured AS (
    SELECT DISTINCT fit_id, round_no, valid_loss FROM boosting_rounds WHERE isfinite(valid_loss)
), marked AS (
    SELECT *, coalesce(valid_loss < min(valid_loss) OVER (
               PARTITION BY fit_id ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS becomes_best
    FROM measured
), waited AS (
    SELECT *,
           round_no - max(round_no) FILTER (becomes_best) OVER (PARTITION BY fit_id ORDER BY round_no) AS rounds_waited
    FROM marked
), stopped AS (
    SELECT *, min(round_no) FILTER (rounds_waited >= 100) OVER (PARTITION BY fit_id) AS stop_round
    FROM (SELECT fit_id, max(round_no) AS last_round FROM boosting_rounds GROUP BY fit_id)
    LEFT JOIN waited USING (fit_id)
)
SELECT fit_id, coalesce(max(round_no) FILTER (becomes_best), last_round) AS best_round,
       min(valid_loss) AS best_loss, stop_round
FROM stopped
WHERE stop_round IS NULL OR round_no < stop_round
GROUP BY fit_id, last_round, stop_round
