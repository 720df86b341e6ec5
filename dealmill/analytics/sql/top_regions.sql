-- The ten pairs of client region and state with the most won revenue.
SELECT region, state, sum(deal_value) AS revenue, count(*) AS deals,
       (round(1000000 * revenue / count(deal_value)) / 1000000)::DECIMAL(16, 6) AS avg_deal
FROM deals JOIN client_accounts USING (client_id)
WHERE stage = 'Closed Won'
GROUP BY region, state
ORDER BY revenue DESC NULLS LAST, region NULLS FIRST, state NULLS FIRST
LIMIT 10
