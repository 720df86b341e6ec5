-- Distinct changes per day and op.
SELECT changed_at::DATE AS change_date, op, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
       count(DISTINCT deal_id) FILTER (NOT is_late) AS deals
FROM (SELECT DISTINCT *, received_at > changed_at + INTERVAL 24 HOUR AS is_late FROM deal_changes)
GROUP BY ALL
