-- Each segment's monthly revenue in 2024, from the rows that keep the length limits.
WITH merged AS (
    FROM (SELECT * FROM deal_changes UNION ALL BY NAME SELECT *, 'opening' AS op FROM deals)
    WHERE coalesce(length(stage), 0) <= 30
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1 AND op <> 'delete'
), firms AS (
    FROM client_accounts
    WHERE (length(client_name) > 150 OR length(industry) > 80 OR greatest(length(region), length(state), length(country)) > 50) IS NOT TRUE
), offers AS (
    FROM programs WHERE (length(program_name) > 100 OR length(category) > 50) IS NOT TRUE
), wins AS (
    SELECT unnest(['all', 'program', 'industry']) AS segment_type, unnest(['All', program_name, industry]) AS segment,
           strftime(close_date, '%Y-%m') AS month, deal_value, deal_id
    FROM merged LEFT JOIN firms USING (client_id) LEFT JOIN offers USING (program_id)
    WHERE stage = 'Closed Won' AND year(close_date) = 2024
), grid AS (
    SELECT DISTINCT segment_type, segment, printf('2024-%02d', unnest(range(1, 13))) AS month FROM wins WHERE segment IS NOT NULL
), planned AS (
    SELECT 'all' AS segment_type, strftime(month_year, '%Y-%m') AS month, sum(target_revenue) AS target FROM monthly_targets GROUP BY ALL
)
SELECT segment_type, segment, month, coalesce(sum(deal_value), 0)::DECIMAL(22, 2) AS revenue, count(deal_id) AS deals,
       max(target)::DECIMAL(22, 2) AS target
FROM grid LEFT JOIN wins USING (segment_type, segment, month) LEFT JOIN planned USING (segment_type, month)
GROUP BY ALL
