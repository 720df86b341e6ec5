-- Won revenue and wins for each month of 2024.
SELECT strftime(close_date, '%Y-%m') AS month, sum(deal_value) AS total_revenue, count(*) AS deals_closed
FROM deals
WHERE close_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND stage = 'Closed Won'
GROUP BY ALL
ORDER BY ALL
