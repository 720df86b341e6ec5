-- The deals created in 2024 by current stage.
SELECT stage, count(*) AS deal_count, sum(deal_value) AS stage_value,
       (round(1000000 * stage_value / count(deal_value)) / 1000000)::DECIMAL(16, 6) AS avg_deal,
       coalesce(list_position(['Lead', 'Qualified', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost'], stage), 0) AS stage_order
FROM deals
WHERE created_at BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY stage
ORDER BY stage_order, stage NULLS FIRST
