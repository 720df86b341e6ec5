-- The twenty latest deals with a known client and program.
SELECT (row_number() OVER (ORDER BY close_date DESC NULLS LAST, deal_id DESC))::INT AS position,
       deal_id, client_name, program_name AS program, region, deal_value, close_date, stage
FROM deals JOIN client_accounts USING (client_id) JOIN programs USING (program_id)
ORDER BY position
LIMIT 20
