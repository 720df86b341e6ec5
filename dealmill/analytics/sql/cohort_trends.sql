-- Buyers and revenue per creation month and months since.
WITH cohorts AS (
    SELECT client_id, created_at AS joined, strftime(created_at, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY strftime(created_at, '%Y-%m')) AS cohort_size
    FROM client_accounts
)
SELECT cohort_month, date_diff('month', joined, close_date)::INT AS months_since, cohort_size,
       count(DISTINCT client_id) AS buying_clients,
       (round(1000 * buying_clients / cohort_size) / 10)::DECIMAL(4, 1) AS retention_pct,
       coalesce(sum(deal_value), 0) AS revenue
FROM cohorts JOIN deals USING (client_id)
WHERE stage = 'Closed Won' AND months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
