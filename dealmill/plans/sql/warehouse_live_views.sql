-- Wins per calendar quarter, before and after all changes.
WITH merged AS (
    FROM (SELECT * FROM deal_changes UNION ALL BY NAME SELECT *, 'opening' AS op FROM deals)
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1 AND op <> 'delete'
)
SELECT reading, year(close_date)::INT AS yr, quarter(close_date)::INT AS qtr, count(*) AS deals_won,
       sum(deal_value)::DECIMAL(22, 2) AS total_revenue,
       (round(1000000 * total_revenue / count(deal_value)) / 1000000)::DECIMAL(16, 6) AS avg_deal_size,
       count(DISTINCT client_id) AS unique_clients
FROM (SELECT 'before' AS reading, * FROM deals UNION ALL BY NAME SELECT 'after' AS reading, * FROM merged)
WHERE stage = 'Closed Won'
GROUP BY reading, yr, qtr
