-- Won revenue beside the target for the months of 2024.
WITH won AS (
    SELECT strftime(close_date, '%Y-%m') AS month, sum(deal_value) AS amount
    FROM deals WHERE stage = 'Closed Won' AND year(close_date) = 2024 GROUP BY ALL
), planned AS (
    SELECT strftime(month_year, '%Y-%m') AS month, sum(target_revenue) AS target
    FROM monthly_targets WHERE year(month_year) = 2024 GROUP BY ALL
)
SELECT month, coalesce(amount, 0) AS revenue, target, revenue - target AS variance,
       (round(100000 * revenue / nullif(100 * target, 0)) / 10)::DECIMAL(26, 1) AS attainment_pct
FROM won FULL JOIN planned USING (month)
ORDER BY month
