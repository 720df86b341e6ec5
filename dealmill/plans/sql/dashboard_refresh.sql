-- The cards of every period and segment of 2024.
WITH periods(period, first_month, last_month) AS (
    VALUES ('Q3', 7, 9), ('Q4', 10, 12), ('H2', 7, 12), ('FY', 1, 12)
), members AS (
    SELECT period, first_month, last_month, month(close_date) AS m, client_id, deal_value, stage = 'Closed Won' AS won,
           unnest(['all', 'program', 'industry']) AS segment_type, unnest(['All', program_name, industry]) AS segment
    FROM deals LEFT JOIN programs USING (program_id) LEFT JOIN client_accounts USING (client_id)
    JOIN periods ON month(close_date) BETWEEN first_month AND last_month
    WHERE stage IN ('Closed Won', 'Closed Lost') AND year(close_date) = 2024
), cards AS (
    SELECT period, segment_type, segment, generate_series(first_month, last_month) AS months,
           coalesce(sum(deal_value) FILTER (won), 0) AS revenue,
           count(DISTINCT client_id) FILTER (won) AS buying_clients,
           (round(100 * sum(deal_value) FILTER (won) / count(deal_value) FILTER (won)) / 100)::DECIMAL(12, 2) AS avg_deal,
           (round(1000 * count(*) FILTER (won) / count(*)) / 10)::DECIMAL(4, 1) AS win_rate_pct
    FROM members WHERE segment IS NOT NULL
    GROUP BY period, segment_type, segment, first_month, last_month
), points AS (
    SELECT period, segment_type, segment, m, coalesce(sum(deal_value) FILTER (won), 0) AS amount
    FROM (SELECT period, segment_type, segment, unnest(months) AS m FROM cards)
    LEFT JOIN members USING (period, segment_type, segment, m)
    GROUP BY ALL
)
SELECT cards.* EXCLUDE (months),
       '$' || (round(revenue / 10000) / 100)::DECIMAL(22, 2) || 'M' AS revenue_label,
       '$' || (round(avg_deal / 100) / 10)::DECIMAL(22, 1) || 'K' AS avg_deal_label,
       revenue_series
FROM cards JOIN (SELECT period, segment_type, segment, list(amount ORDER BY m) AS revenue_series FROM points GROUP BY ALL)
USING (period, segment_type, segment)
