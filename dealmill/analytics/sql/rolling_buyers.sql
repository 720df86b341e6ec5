-- The ninety days up to each day with a win.
WITH wins AS (SELECT * FROM deals WHERE stage = 'Closed Won')
SELECT days.close_date, coalesce(sum(deal_value), 0) AS revenue, count(*) AS deals, count(DISTINCT client_id) AS buying_clients
FROM (SELECT DISTINCT close_date FROM wins) days
JOIN wins ON wins.close_date BETWEEN days.close_date - 89 AND days.close_date
GROUP BY ALL
