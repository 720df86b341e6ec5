-- Results of each known rep with a deal.
SELECT rep_id, any_value(full_name) AS rep,
       count(*) FILTER (stage = 'Closed Won') AS won,
       count(*) FILTER (stage = 'Closed Lost') AS lost,
       count(*) AS total,
       (round(1000 * won / nullif(won + lost, 0)) / 10)::DECIMAL(4, 1) AS win_rate_pct,
       sum(if(stage = 'Closed Won', deal_value, 0)) AS total_revenue
FROM deals JOIN sales_reps USING (rep_id)
GROUP BY rep_id
ORDER BY win_rate_pct DESC NULLS LAST, rep_id
