-- Thirteen Mondays' headlines, each from the whole book as it stood that morning.
WITH mondays AS (
    SELECT DATE '2025-01-06' + 7 * n::INT AS report_date FROM range(13) r(n)
), versions AS (
    SELECT * FROM deal_changes UNION ALL BY NAME SELECT *, 'opening' AS op FROM deals
), books AS (
    SELECT * FROM mondays JOIN versions ON received_at IS NULL OR received_at < report_date + INTERVAL 8 HOUR
    QUALIFY row_number() OVER (PARTITION BY report_date, deal_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op <> 'delete' AND year(close_date) = year(report_date)
)
SELECT report_date, coalesce(sum(deal_value) FILTER (stage = 'Closed Won'), 0) AS total_revenue,
       count(*) FILTER (stage = 'Closed Won') AS total_deals,
       (round(100 * total_revenue / greatest(total_deals, 1)) / 100)::DECIMAL(12, 2) AS avg_deal,
       (round(1000 * total_deals / nullif(total_deals + count(*) FILTER (stage = 'Closed Lost'), 0)) / 10)::DECIMAL(4, 1) AS win_rate_pct
FROM mondays LEFT JOIN books USING (report_date)
GROUP BY report_date
