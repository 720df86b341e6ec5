-- The report's reps.
SELECT rep_id, any_value(full_name) AS rep,
       count(*) FILTER (stage = 'Closed Won') AS won,
       sum(if(stage = 'Closed Won', deal_value, 0)) AS revenue,
       (round(1000 * won / nullif(won + count(*) FILTER (stage = 'Closed Lost'), 0)) / 10)::DECIMAL(4, 1) AS win_rate
FROM deals JOIN sales_reps USING (rep_id)
GROUP BY rep_id
ORDER BY revenue DESC NULLS LAST, rep_id
