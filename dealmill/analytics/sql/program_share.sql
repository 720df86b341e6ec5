-- Won revenue per program name and its share. Ratios are taken in whole cents so that halves are exact.
WITH wins AS (SELECT * FROM deals JOIN programs USING (program_id) WHERE stage = 'Closed Won')
SELECT program_name, sum(deal_value) AS revenue, count(*) AS deal_count,
       (round(100000 * revenue / (SELECT nullif(100 * sum(deal_value), 0) FROM wins)) / 10)::DECIMAL(26, 1) AS pct_share
FROM wins
GROUP BY program_name
ORDER BY revenue DESC NULLS LAST, program_name
