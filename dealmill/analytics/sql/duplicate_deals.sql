-- Deals that repeat one with a lower id.
SELECT deal_id, min(deal_id) OVER same AS original_id, count(*) OVER same AS copies, client_id, deal_value, stage
FROM deals
WHERE client_id IS NOT NULL
WINDOW same AS (PARTITION BY client_id, program_id, rep_id, deal_value, close_date, created_at)
QUALIFY deal_id > original_id
