-- The deals created in 2025 by client region and latest stage.
WITH latest AS (
    SELECT * FROM deal_changes
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'delete' AND year(created_at) = 2025
)
SELECT region, stage, count(*) AS deal_count, coalesce(sum(deal_value), 0) AS stage_value
FROM latest LEFT JOIN client_accounts USING (client_id)
GROUP BY ALL
