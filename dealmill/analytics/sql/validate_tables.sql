-- Every broken rule of the four tables.
WITH texts(table_name, row_key, column_name, text, max_length) AS (
    SELECT 'client_accounts', client_id, unnest(['client_name', 'industry', 'region', 'state', 'country']),
           unnest([client_name, industry, region, state, country]), unnest([150, 80, 50, 50, 50]) FROM client_accounts
    UNION ALL SELECT 'programs', program_id, unnest(['program_name', 'category']),
           unnest([program_name, category]), unnest([100, 50]) FROM programs
    UNION ALL SELECT 'sales_reps', rep_id, unnest(['full_name', 'email', 'region']),
           unnest([full_name, email, region]), unnest([100, 150, 50]) FROM sales_reps
    UNION ALL SELECT 'deals', deal_id, 'stage', stage, 30 FROM deals
), ids(table_name, row_key, column_name) AS (
    SELECT 'client_accounts', client_id, 'client_id' FROM client_accounts
    UNION ALL SELECT 'programs', program_id, 'program_id' FROM programs
    UNION ALL SELECT 'sales_reps', rep_id, 'rep_id' FROM sales_reps
    UNION ALL SELECT 'deals', deal_id, 'deal_id' FROM deals
), pointers AS (
    SELECT deal_id, unnest(['client_id', 'program_id', 'rep_id']) AS column_name,
           unnest([client_id, program_id, rep_id]) AS row_key FROM deals
)
SELECT table_name, row_key, column_name, 'too_long' AS rule FROM texts WHERE length(text) > max_length
UNION ALL SELECT table_name, row_key, column_name, 'missing' FROM texts WHERE text IS NULL AND column_name IN ('client_name', 'program_name')
UNION ALL SELECT *, 'missing' FROM ids WHERE row_key IS NULL
UNION ALL SELECT *, 'duplicate_key' FROM ids GROUP BY table_name, row_key, column_name HAVING count(row_key) > 1
UNION ALL SELECT 'deals', deal_id, column_name, 'orphan' FROM pointers ANTI JOIN ids USING (column_name, row_key) WHERE row_key IS NOT NULL
