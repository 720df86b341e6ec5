-- Clients per creation month.
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_clients
FROM client_accounts
GROUP BY ALL
ORDER BY month NULLS FIRST
