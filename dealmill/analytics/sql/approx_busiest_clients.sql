-- The clients with at least a thousandth of a year's new deals.
SELECT year(created_at)::INT AS yr, client_id, count(*) AS deals, (sum(count(*)) OVER (PARTITION BY yr))::BIGINT AS year_deals
FROM deals
WHERE client_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY yr, client_id
QUALIFY count(*) * 1000 >= year_deals
