-- The ten latest deals with a known client, program and rep.
SELECT (row_number() OVER (ORDER BY close_date DESC NULLS LAST, deal_id DESC))::INT AS position,
       deal_id, client_name AS client, program_name AS program, c.region, deal_value, close_date,
       CASE stage WHEN 'Closed Won' THEN 'Won' WHEN 'Closed Lost' THEN 'Lost' ELSE 'In Progress' END AS status,
       full_name AS rep
FROM deals JOIN client_accounts c USING (client_id) JOIN programs USING (program_id) JOIN sales_reps USING (rep_id)
ORDER BY position
LIMIT 10
