-- Open deals last edited more than 336 hours before the latest edit of all.
WITH latest AS (
    SELECT *, epoch_us(max(changed_at) OVER ()) - epoch_us(changed_at) AS idle FROM deal_changes
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT deal_id, change_id AS last_change_id, rep_id, stage, deal_value, (idle // 86400000000)::INT AS idle_days
FROM latest
WHERE op <> 'delete' AND coalesce(stage, '') NOT IN ('Closed Won', 'Closed Lost') AND idle > 336 * 3600000000
