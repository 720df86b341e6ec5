-- The thirteen months up to December 2024.
WITH months AS (
    SELECT last_day(DATE '2023-12-01' + to_months(n::INT)) AS final_day FROM range(13) r(n)
), closed AS (
    SELECT *, stage = 'Closed Won' AS won FROM deals WHERE stage IN ('Closed Won', 'Closed Lost')
)
SELECT strftime(final_day, '%Y-%m') AS month,
       coalesce(sum(deal_value) FILTER (won), 0) AS revenue,
       (SELECT count(*) FROM client_accounts c WHERE c.created_at <= final_day) AS total_clients,
       (round(100 * sum(deal_value) FILTER (won) / count(deal_value) FILTER (won)) / 100)::DECIMAL(12, 2) AS avg_deal,
       (round(1000 * count(*) FILTER (won) / nullif(count(won), 0)) / 10)::DECIMAL(4, 1) AS win_rate_pct
FROM months LEFT JOIN closed ON last_day(close_date) = final_day
GROUP BY final_day
ORDER BY final_day
