-- The report's eight regions.
SELECT region, state, sum(deal_value) AS revenue, count(*) AS deals
FROM deals JOIN client_accounts USING (client_id)
WHERE stage = 'Closed Won'
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, region NULLS FIRST, state NULLS FIRST
LIMIT 8
