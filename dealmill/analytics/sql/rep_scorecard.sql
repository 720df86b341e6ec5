-- Quarterly results per rep.
WITH quarters AS (
    SELECT rep_id, region, year(close_date)::INT AS yr, quarter(close_date)::INT AS qtr,
           count(*) FILTER (stage = 'Closed Won') AS won, count(*) FILTER (stage = 'Closed Lost') AS lost,
           coalesce(sum(deal_value) FILTER (stage = 'Closed Won'), 0) AS revenue
    FROM deals JOIN sales_reps USING (rep_id)
    WHERE stage IN ('Closed Won', 'Closed Lost') AND close_date IS NOT NULL
    GROUP BY ALL
)
SELECT q.rep_id, q.yr, q.qtr, q.won, q.lost, q.revenue,
       sum(q.revenue) OVER (PARTITION BY q.rep_id, q.yr ORDER BY q.qtr) AS ytd_revenue,
       (round(1000 * q.won / (q.won + q.lost)) / 10)::DECIMAL(4, 1) AS win_rate_pct,
       (round(1000 * sum(q.won) OVER peers / sum(q.won + q.lost) OVER peers) / 10)::DECIMAL(4, 1) AS region_win_rate_pct,
       (round(100000 * (q.revenue - p.revenue) / nullif(100 * p.revenue, 0)) / 10)::DECIMAL(26, 1) AS growth_pct
FROM quarters q LEFT JOIN quarters p ON p.rep_id = q.rep_id AND p.yr * 4 + p.qtr = q.yr * 4 + q.qtr - 1
WINDOW peers AS (PARTITION BY q.region, q.yr, q.qtr)
