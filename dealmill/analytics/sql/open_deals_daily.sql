-- The deals open at the end of each day.
WITH days AS (
    SELECT unnest(generate_series(min(created_at), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS as_of FROM deals
), spans AS (
    SELECT deal_id, deal_value, created_at,
           if(stage IN ('Closed Won', 'Closed Lost'), close_date, DATE '9999-12-31') AS closes
    FROM deals
)
SELECT as_of, count(deal_id) AS open_deals, coalesce(sum(deal_value), 0) AS open_value
FROM days LEFT JOIN spans ON created_at <= as_of AND as_of < closes
GROUP BY ALL
