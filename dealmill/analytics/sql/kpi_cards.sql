-- The cards for each period of 2024.
WITH periods(period, first_month, last_month) AS (
    VALUES ('Q1', 1, 3), ('Q2', 4, 6), ('Q3', 7, 9), ('Q4', 10, 12), ('H1', 1, 6), ('H2', 7, 12), ('FY', 1, 12)
), closed AS (
    SELECT *, stage = 'Closed Won' AS won FROM deals
    WHERE stage IN ('Closed Won', 'Closed Lost') AND year(close_date) = 2024
)
SELECT period,
       coalesce(sum(deal_value) FILTER (won), 0) AS revenue,
       (SELECT count(*) FROM client_accounts c WHERE c.created_at <= last_day(make_date(2024, last_month, 1))) AS total_clients,
       count(DISTINCT client_id) FILTER (won) AS buying_clients,
       (round(100 * sum(deal_value) FILTER (won) / count(deal_value) FILTER (won)) / 100)::DECIMAL(12, 2) AS avg_deal,
       (round(1000 * count(*) FILTER (won) / nullif(count(won), 0)) / 10)::DECIMAL(4, 1) AS win_rate_pct
FROM periods LEFT JOIN closed ON month(close_date) BETWEEN first_month AND last_month
GROUP BY period, last_month
