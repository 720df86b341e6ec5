-- Won revenue at four depths.
SELECT (3 - grouping(region) - grouping(state) - grouping(client_id))::INT AS depth,
       region, state, client_id, client_name, coalesce(sum(deal_value), 0) AS revenue, count(*) AS deals
FROM deals JOIN client_accounts USING (client_id)
WHERE stage = 'Closed Won'
GROUP BY ROLLUP (region, state, (client_id, client_name))
HAVING count(*) > 0
