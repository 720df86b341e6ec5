-- Rows loaded and set aside per table.
WITH c AS (
    SELECT client_id, coalesce(length(client_name) > 150 OR length(industry) > 80 OR length(region) > 50
                               OR length(state) > 50 OR length(country) > 50, false) AS bad FROM client_accounts
), p AS (
    SELECT program_id, coalesce(length(program_name) > 100 OR length(category) > 50, false) AS bad FROM programs
), r AS (
    SELECT rep_id, coalesce(length(full_name) > 100 OR length(email) > 150 OR length(region) > 50, false) AS bad FROM sales_reps
), d AS (
    SELECT deal_value, coalesce(length(stage) > 30, false) AS bad,
           (client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM c WHERE NOT c.bad))
           OR (program_id IS NOT NULL AND program_id NOT IN (SELECT program_id FROM p WHERE NOT p.bad))
           OR (rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM r WHERE NOT r.bad)) AS orphan
    FROM deals
)
SELECT 'deals' AS table_name, count(*) AS rows_read, count(*) FILTER (NOT bad) AS rows_loaded, count(*) FILTER (bad) AS rows_rejected,
       count(*) FILTER (orphan AND NOT bad) AS orphan_rows, sum(deal_value) FILTER (NOT bad) AS loaded_value FROM d
UNION ALL SELECT 'client_accounts', count(*), count(*) FILTER (NOT bad), count(*) FILTER (bad), 0, NULL FROM c
UNION ALL SELECT 'programs', count(*), count(*) FILTER (NOT bad), count(*) FILTER (bad), 0, NULL FROM p
UNION ALL SELECT 'sales_reps', count(*), count(*) FILTER (NOT bad), count(*) FILTER (bad), 0, NULL FROM r
