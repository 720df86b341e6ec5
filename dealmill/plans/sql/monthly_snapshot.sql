-- The monthly KPI table.
WITH events AS (
    SELECT close_date AS day, stage AS kind, deal_value FROM deals WHERE stage IN ('Closed Won', 'Closed Lost')
    UNION ALL SELECT created_at, 'new', NULL FROM client_accounts
    UNION ALL
    SELECT coalesce((SELECT max(close_date) FROM deals d WHERE d.client_id = c.client_id AND stage = 'Closed Won'), c.created_at), 'churn', NULL
    FROM client_accounts c WHERE NOT is_active
)
SELECT year(day) * 100 + month(day) AS kpi_id, date_trunc('month', day)::DATE AS month_year,
       coalesce(sum(deal_value) FILTER (kind = 'Closed Won'), 0) AS total_revenue,
       count(*) FILTER (kind = 'new') AS new_clients, count(*) FILTER (kind = 'churn') AS churned,
       count(*) FILTER (kind = 'Closed Won') AS deals_won, count(*) FILTER (kind = 'Closed Lost') AS deals_lost,
       (round(100 * total_revenue / nullif(count(deal_value) FILTER (kind = 'Closed Won'), 0)) / 100)::DECIMAL(12, 2) AS avg_deal_size
FROM events
WHERE day IS NOT NULL
GROUP BY kpi_id, month_year
