-- All deals with names. Empty text comes back from CSV as null.
SELECT deal_id, nullif(client_name, '') AS client_name, nullif(industry, '') AS industry, nullif(c.region, '') AS region,
       nullif(state, '') AS state, nullif(program_name, '') AS program, deal_value, nullif(stage, '') AS stage,
       close_date, nullif(full_name, '') AS rep
FROM deals LEFT JOIN client_accounts c USING (client_id) LEFT JOIN programs USING (program_id) LEFT JOIN sales_reps USING (rep_id)
