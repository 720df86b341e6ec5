-- New and churned clients per month.
WITH events AS (
    SELECT created_at AS day, true AS is_new FROM client_accounts
    UNION ALL
    SELECT coalesce((SELECT max(close_date) FROM deals d WHERE d.client_id = c.client_id AND stage = 'Closed Won'), c.created_at), false
    FROM client_accounts c WHERE NOT is_active
)
SELECT strftime(day, '%Y-%m') AS month, count(*) FILTER (is_new) AS new_clients,
       count(*) FILTER (NOT is_new) AS churned, new_clients - churned AS net_change
FROM events
WHERE day IS NOT NULL
GROUP BY month
ORDER BY month
