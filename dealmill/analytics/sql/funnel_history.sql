-- Deals entering, leaving and standing in each stage per day.
WITH versions AS (
    SELECT DISTINCT deal_id, changed_at, change_id, op = 'delete' AS deleted, stage FROM deal_changes
    UNION ALL SELECT deal_id, NULL, NULL, false, stage FROM deals
), steps AS (
    SELECT changed_at::DATE AS day, deleted, stage, lead(changed_at::DATE) OVER edits AS until,
           lag(deleted, 1, true) OVER edits AS was_deleted, lag(stage) OVER edits AS old_stage
    FROM versions
    WINDOW edits AS (PARTITION BY deal_id ORDER BY changed_at NULLS FIRST, change_id)
), events AS (
    SELECT day, stage, true AS enters FROM steps WHERE NOT deleted AND (was_deleted OR stage IS DISTINCT FROM old_stage)
    UNION ALL
    SELECT day, old_stage, false FROM steps WHERE NOT was_deleted AND (deleted OR stage IS DISTINCT FROM old_stage)
)
SELECT day, stage, count(*) FILTER (enters) AS entered, count(*) FILTER (NOT enters) AS exited,
       (SELECT count(*) FROM steps s
        WHERE NOT s.deleted AND s.stage IS NOT DISTINCT FROM e.stage
          AND coalesce(s.day <= e.day, true) AND coalesce(s.until > e.day, true)) AS deals
FROM events e
WHERE day IS NOT NULL
GROUP BY day, stage
