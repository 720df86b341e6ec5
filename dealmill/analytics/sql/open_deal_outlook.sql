-- Open deals weighted by their program's win rate.
WITH weighted AS (
    SELECT *, coalesce(avg(CASE stage WHEN 'Closed Won' THEN 1 WHEN 'Closed Lost' THEN 0 END) OVER (PARTITION BY program_id), 0) AS weight,
           CASE WHEN close_date IS NULL THEN 'undated' WHEN close_date <= DATE '2024-12-31' THEN 'overdue'
                ELSE strftime(close_date, '%Y-%m') END AS bucket
    FROM deals
)
SELECT bucket, count(*) AS open_deals, coalesce(sum(deal_value), 0) AS open_value,
       coalesce(sum(deal_value * weight), 0) AS expected_value,
       (SELECT sum(target_revenue) FROM monthly_targets WHERE strftime(month_year, '%Y-%m') = bucket) AS target
FROM weighted
WHERE stage IS NULL OR stage NOT IN ('Closed Won', 'Closed Lost')
GROUP BY bucket
