-- Monthly control totals of the deals after all changes.
WITH merged AS (
    FROM (SELECT * FROM deal_changes UNION ALL BY NAME SELECT *, 'opening' AS op FROM deals)
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1 AND op <> 'delete'
)
SELECT strftime(close_date, '%Y-%m') AS month, count(*) AS deals, count(change_id) AS changed,
       count(*) FILTER (stage = 'Closed Won') AS won, coalesce(sum(deal_value), 0)::DECIMAL(22, 2) AS total_value,
       coalesce(sum(length(notes)), 0) AS notes_length
FROM merged
GROUP BY month
