-- Won values against list prices.
SELECT program_id, year(close_date)::INT AS yr, program_name, count(*) AS deals, sum(deal_value) AS revenue,
       sum(base_price) AS list_revenue, sum((deal_value < base_price)::INT)::BIGINT AS below_list,
       (round(100000 * revenue / nullif(100 * list_revenue, 0)) / 10)::DECIMAL(26, 1) AS realization_pct
FROM deals JOIN programs USING (program_id)
WHERE stage = 'Closed Won' AND deal_value IS NOT NULL
GROUP BY program_id, yr, program_name
