-- Closed deals for all sixteen subsets of four dimensions.
WITH closed AS (
    SELECT year(close_date)::INT AS yr, program_name, region, industry, client_id, deal_value, stage = 'Closed Won' AS is_win
    FROM deals LEFT JOIN programs USING (program_id) LEFT JOIN client_accounts USING (client_id)
    WHERE stage IN ('Closed Won', 'Closed Lost')
)
SELECT grouping(yr, program_name, region, industry)::INT AS level_id, yr, program_name, region, industry,
       count(*) FILTER (is_win) AS won, count(*) FILTER (NOT is_win) AS lost,
       coalesce(sum(deal_value) FILTER (is_win), 0) AS revenue,
       count(DISTINCT client_id) FILTER (is_win) AS buying_clients,
       (round(1000 * won / nullif(count(*), 0)) / 10)::DECIMAL(4, 1) AS win_rate_pct
FROM closed
GROUP BY CUBE (yr, program_name, region, industry)
HAVING count(*) > 0
