-- Each month's won revenue against the preceding row.
SELECT *, (round(100000 * (revenue - prev_month_rev) / nullif(100 * prev_month_rev, 0)) / 10)::DECIMAL(26, 1) AS mom_growth_pct
FROM (
    SELECT month, sum(deal_value) AS revenue, lag(sum(deal_value)) OVER (ORDER BY month NULLS FIRST) AS prev_month_rev
    FROM (SELECT strftime(close_date, '%Y-%m') AS month, deal_value FROM deals WHERE stage = 'Closed Won')
    GROUP BY month
)
ORDER BY month NULLS FIRST
