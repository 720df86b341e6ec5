-- Wins per calendar quarter.
SELECT year(close_date)::INT AS yr, quarter(close_date)::INT AS qtr, count(*) AS deals_won, sum(deal_value) AS total_revenue,
       (round(1000000 * total_revenue / count(deal_value)) / 1000000)::DECIMAL(16, 6) AS avg_deal_size,
       count(DISTINCT client_id) AS unique_clients
FROM deals
WHERE stage = 'Closed Won'
GROUP BY yr, qtr
