-- Every problem of the flat extract.
WITH texts AS (
    SELECT row_id, deal_id, unnest(['client_name', 'industry', 'region', 'state', 'program', 'stage', 'rep']) AS column_name,
           unnest([client_name, industry, region, state, program, stage, rep]) AS text,
           unnest([150, 80, 50, 50, 100, 30, 100]) AS max_length
    FROM flat_deals
), sent AS (
    SELECT row_id, deal_id, max(row_id) OVER (PARTITION BY deal_id) AS last_row,
           [client_name, industry, region, state, program, deal_value::VARCHAR, stage, close_date::VARCHAR, rep] AS content
    FROM flat_deals WHERE deal_id IS NOT NULL
)
SELECT row_id, deal_id, column_name, 'too_long' AS rule FROM texts WHERE length(text) > max_length
UNION ALL SELECT row_id, deal_id, 'deal_id', 'missing' FROM flat_deals WHERE deal_id IS NULL
UNION ALL SELECT row_id, deal_id, 'client_name', 'missing' FROM flat_deals WHERE client_name IS NULL
UNION ALL SELECT row_id, deal_id, 'program', 'unknown' FROM flat_deals
          WHERE program IS NOT NULL AND program NOT IN (SELECT program_name FROM programs)
UNION ALL SELECT a.row_id, a.deal_id, 'deal_id', if(a.content IS NOT DISTINCT FROM b.content, 'repeated', 'conflicting')
          FROM sent a JOIN sent b ON b.row_id = a.last_row AND a.row_id < a.last_row
