-- Monthly results of the deals after all changes.
WITH book AS (
    SELECT *, strftime(close_date, '%Y-%m') AS month
    FROM (SELECT * FROM deal_changes UNION ALL BY NAME SELECT *, 'opening' AS op FROM deals)
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1 AND op <> 'delete'
), planned AS (
    SELECT strftime(month_year, '%Y-%m') AS month, sum(target_revenue) AS target FROM monthly_targets GROUP BY ALL
)
SELECT month, count(*) FILTER (stage = 'Closed Won') AS won, count(*) FILTER (stage = 'Closed Lost') AS lost,
       coalesce(sum(deal_value) FILTER (stage = 'Closed Won'), 0) AS revenue,
       count(DISTINCT client_id) FILTER (stage = 'Closed Won') AS buying_clients,
       (round(1000 * won / (won + lost)) / 10)::DECIMAL(4, 1) AS win_rate_pct,
       (round(100000 * revenue / nullif(100 * target, 0)) / 10)::DECIMAL(26, 1) AS attainment_pct
FROM book LEFT JOIN planned USING (month)
WHERE stage IN ('Closed Won', 'Closed Lost') AND month IS NOT NULL
GROUP BY month, target
