-- Each region's five biggest clients of 2024.
WITH per_client AS (
    SELECT region, client_id, client_name, coalesce(sum(deal_value), 0) AS revenue, count(*) AS deals
    FROM deals JOIN client_accounts USING (client_id)
    WHERE stage = 'Closed Won' AND year(close_date) = 2024
    GROUP BY ALL
)
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY revenue DESC, client_id))::INT AS position,
       client_id, client_name, revenue, deals,
       (round(100000 * revenue / nullif(100 * sum(revenue) OVER (PARTITION BY region), 0)) / 10)::DECIMAL(26, 1) AS region_share_pct
FROM per_client
QUALIFY position <= 5
