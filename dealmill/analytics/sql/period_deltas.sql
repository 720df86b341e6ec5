-- Each card against the preceding period of the same length.
WITH spans(period, is_current, first_day, final_day) AS (
    VALUES ('Q3', true, DATE '2024-07-01', DATE '2024-09-30'), ('Q3', false, DATE '2024-04-01', DATE '2024-06-30'),
           ('Q4', true, DATE '2024-10-01', DATE '2024-12-31'), ('Q4', false, DATE '2024-07-01', DATE '2024-09-30'),
           ('H2', true, DATE '2024-07-01', DATE '2024-12-31'), ('H2', false, DATE '2024-01-01', DATE '2024-06-30'),
           ('FY', true, DATE '2024-01-01', DATE '2024-12-31'), ('FY', false, DATE '2023-01-01', DATE '2023-12-31')
), totals AS (
    SELECT period, is_current,
           count(*) FILTER (stage = 'Closed Won') AS won,
           count(*) FILTER (stage IN ('Closed Won', 'Closed Lost')) AS closed,
           count(deal_value) FILTER (stage = 'Closed Won') AS valued,
           count(DISTINCT client_id) FILTER (stage = 'Closed Won') AS buyers,
           (100 * coalesce(sum(deal_value) FILTER (stage = 'Closed Won'), 0))::HUGEINT AS cents,
           (SELECT count(*) FROM client_accounts c WHERE c.created_at <= final_day) AS clients
    FROM spans LEFT JOIN deals ON close_date BETWEEN first_day AND final_day
    GROUP BY period, is_current, final_day
), fractions AS (
    SELECT period, is_current, 'revenue' AS metric, cents AS n, 100 AS d, 100 AS unit FROM totals
    UNION ALL SELECT period, is_current, 'total_clients', clients, 1, 100 FROM totals
    UNION ALL SELECT period, is_current, 'buying_clients', buyers, 1, 100 FROM totals
    UNION ALL SELECT period, is_current, 'avg_deal', cents, nullif(100 * valued, 0), 100 FROM totals
    UNION ALL SELECT period, is_current, 'win_rate_pct', 100 * won, nullif(closed, 0), 10 FROM totals
)
SELECT period, metric,
       (round(a.unit * a.n / a.d) / a.unit)::DECIMAL(22, 2) AS current_value,
       (round(b.unit * b.n / b.d) / b.unit)::DECIMAL(22, 2) AS previous_value,
       (round(1000 * (a.n * b.d - b.n * a.d) / nullif(a.d * if(metric = 'win_rate_pct', 100 * b.d, b.n), 0)) / 10)::DECIMAL(26, 1) AS delta
FROM fractions a JOIN fractions b USING (period, metric)
WHERE a.is_current AND NOT b.is_current
