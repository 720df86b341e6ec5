-- Moves between stages and the mean stay before them.
WITH entries AS (
    SELECT * FROM (SELECT DISTINCT * FROM deal_changes WHERE op <> 'delete' AND stage IS NOT NULL)
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY deal_id ORDER BY changed_at, change_id)
), steps AS (
    SELECT deal_id, lag(stage) OVER edits AS from_stage, stage AS to_stage,
           epoch_us(changed_at) - epoch_us(lag(changed_at) OVER edits) AS stay
    FROM entries
    WINDOW edits AS (PARTITION BY deal_id ORDER BY changed_at, change_id)
)
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT deal_id) AS deals, avg(stay) / 3600000000 AS mean_hours
FROM steps
WHERE from_stage IS NOT NULL
GROUP BY ALL
