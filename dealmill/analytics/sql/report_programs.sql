-- The report's programs.
SELECT program_name, sum(deal_value) AS revenue, count(*) AS deals,
       round(100 * revenue / (100 * count(deal_value)))::DECIMAL(12, 0) AS avg_deal
FROM deals JOIN programs USING (program_id)
WHERE stage = 'Closed Won'
GROUP BY program_name
ORDER BY revenue DESC NULLS LAST, program_name
