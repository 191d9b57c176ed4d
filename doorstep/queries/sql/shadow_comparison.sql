-- uses: delivery_quotes
SELECT CAST(completed_at + INTERVAL 9 HOUR AS DATE) AS local_date, count(*) AS pair_count,
       avg(prod) AS prod_mae, avg(beta) AS beta_mae,
       count(*) FILTER (prod < beta) AS prod_wins, count(*) FILTER (beta < prod) AS beta_wins
FROM (
    SELECT completed_at, max(miss) FILTER (deployment = 'prod') AS prod, max(miss) FILTER (deployment = 'beta') AS beta
    FROM delivery_quotes
    GROUP BY delivery_no, completed_at
)
WHERE prod IS NOT NULL AND beta IS NOT NULL
GROUP BY local_date
