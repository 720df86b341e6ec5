-- The six sections of the report of 2024-12-31.
WITH wins AS (SELECT * FROM deals WHERE stage = 'Closed Won')
SELECT 'summary' AS section, NULL::BIGINT AS ref_id, NULL::VARCHAR AS label, NULL::VARCHAR AS detail,
       coalesce(sum(deal_value), 0) AS revenue, count(*) AS deals,
       (round(100 * revenue / greatest(count(*), 1)) / 100)::DECIMAL(22, 2) AS figure
FROM wins WHERE year(close_date) = 2024
UNION ALL
SELECT 'monthly', NULL, strftime(close_date, '%b %Y'), NULL, sum(deal_value), count(*), NULL
FROM wins WHERE year(close_date) = 2024 GROUP BY 3
UNION ALL
SELECT 'program', NULL, program_name, NULL, sum(deal_value), count(*),
       round(100 * sum(deal_value) / (100 * count(deal_value)))::DECIMAL(22, 2)
FROM wins JOIN programs USING (program_id) GROUP BY program_name
UNION ALL (
    SELECT 'region', NULL, region, state, sum(deal_value), count(*), NULL
    FROM wins JOIN client_accounts USING (client_id) GROUP BY region, state
    ORDER BY sum(deal_value) DESC NULLS LAST, region NULLS FIRST, state NULLS FIRST LIMIT 8
)
UNION ALL
SELECT 'rep', rep_id, full_name, NULL, sum(if(stage = 'Closed Won', deal_value, 0)), count(*) FILTER (stage = 'Closed Won') AS won,
       (round(1000 * won / nullif(won + count(*) FILTER (stage = 'Closed Lost'), 0)) / 10)::DECIMAL(22, 2)
FROM deals JOIN sales_reps USING (rep_id) GROUP BY rep_id, full_name
UNION ALL (
    SELECT 'recent', deal_id, client_name, program_name, deal_value, NULL, NULL
    FROM deals JOIN client_accounts USING (client_id) JOIN programs USING (program_id)
    ORDER BY close_date DESC NULLS LAST, deal_id DESC LIMIT 20
)
