-- Reps ranked by won revenue.
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS region_rank
FROM (
    SELECT rep_id, full_name AS rep, region, coalesce(sum(deal_value) FILTER (stage = 'Closed Won'), 0) AS revenue
    FROM deals JOIN sales_reps USING (rep_id)
    GROUP BY ALL
)
