-- The headline totals of 2024 and their labels.
SELECT coalesce(sum(deal_value), 0) AS total_revenue,
       count(*) AS total_deals,
       (round(100 * total_revenue / greatest(total_deals, 1)) / 100)::DECIMAL(12, 2) AS avg_deal,
       '$' || format('{:,}', round_even(100 * total_revenue / 100, 0)::BIGINT) AS revenue_label,
       total_deals::VARCHAR AS deals_label,
       '$' || format('{:,}', round_even(100 * total_revenue / (100 * greatest(total_deals, 1)), 0)::BIGINT) AS avg_deal_label,
       'December 31, 2024' AS date_label
FROM deals
WHERE stage = 'Closed Won' AND year(close_date) = 2024
