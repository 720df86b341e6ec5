-- The deals of one program name and one client industry.
SELECT * FROM deals
WHERE program_id IN (SELECT program_id FROM programs WHERE program_name = 'Plumbline Audit')
  AND client_id IN (SELECT client_id FROM client_accounts WHERE industry = 'Packaging')
