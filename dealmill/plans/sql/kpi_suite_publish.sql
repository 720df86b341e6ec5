-- Row counts and control totals of the eight KPI results.
WITH wins AS (SELECT * FROM deals WHERE stage = 'Closed Won')
SELECT 'monthly_revenue' AS dataset, count(*) AS row_count, coalesce(sum(x), 0) AS control_total
FROM (SELECT sum(deal_value) AS x FROM wins WHERE year(close_date) = 2024 GROUP BY month(close_date))
UNION ALL SELECT 'program_share', count(*), coalesce(sum(x), 0)
FROM (SELECT sum(deal_value) AS x FROM wins JOIN programs USING (program_id) GROUP BY program_name)
UNION ALL SELECT 'top_regions', count(*), coalesce(sum(x), 0)
FROM (SELECT sum(deal_value) AS x FROM wins JOIN client_accounts USING (client_id) GROUP BY region, state ORDER BY x DESC NULLS LAST LIMIT 10)
UNION ALL SELECT 'stage_funnel', count(*), coalesce(sum(x), 0)
FROM (SELECT sum(deal_value) AS x FROM deals WHERE year(created_at) = 2024 GROUP BY stage)
UNION ALL SELECT 'rep_win_rate', count(*), coalesce(sum(x), 0)
FROM (SELECT sum(deal_value) FILTER (stage = 'Closed Won') AS x FROM deals JOIN sales_reps USING (rep_id) GROUP BY rep_id)
UNION ALL SELECT 'mom_growth', count(*), coalesce(sum(x), 0)
FROM (SELECT sum(deal_value) AS x FROM wins GROUP BY date_trunc('month', close_date))
UNION ALL SELECT 'kpi_summary_view', count(*), coalesce(sum(x), 0)
FROM (SELECT sum(deal_value) AS x FROM wins GROUP BY date_trunc('quarter', close_date))
UNION ALL SELECT 'new_clients', count(*), coalesce(sum(x), 0)
FROM (SELECT count(*)::DECIMAL(22, 2) AS x FROM client_accounts GROUP BY date_trunc('month', created_at))
