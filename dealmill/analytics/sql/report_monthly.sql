-- The report's months of 2024.
SELECT strftime(first_day, '%b %Y') AS month, sum(deal_value) AS revenue, count(*) AS deals
FROM (SELECT date_trunc('month', close_date) AS first_day, deal_value FROM deals WHERE stage = 'Closed Won')
WHERE year(first_day) = 2024
GROUP BY first_day
ORDER BY first_day
