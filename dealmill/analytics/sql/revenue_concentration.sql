-- Clients by won revenue, with cumulative shares.
WITH per_client AS (
    SELECT client_id, sum(deal_value) AS revenue FROM deals
    WHERE stage = 'Closed Won' AND client_id IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
)
SELECT client_id, row_number() OVER ranking AS position, revenue, sum(revenue) OVER ranking AS cumulative_revenue,
       (round(100000 * sum(revenue) OVER ranking / (100 * sum(revenue) OVER ())) / 10)::DECIMAL(4, 1) AS cumulative_pct
FROM per_client
WINDOW ranking AS (ORDER BY revenue DESC, client_id)
