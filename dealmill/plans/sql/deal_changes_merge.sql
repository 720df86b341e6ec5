-- The deals after all changes.
SELECT deal_id, client_id, program_id, rep_id, deal_value, stage, close_date, created_at, notes
FROM (SELECT * FROM deal_changes UNION ALL BY NAME SELECT *, 'opening' AS op FROM deals)
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1 AND op <> 'delete'
