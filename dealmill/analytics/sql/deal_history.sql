-- Each deal's spells in a stage.
WITH versions AS (
    SELECT DISTINCT deal_id, changed_at, change_id, op = 'delete' AS deleted, stage, deal_value FROM deal_changes
    UNION ALL SELECT deal_id, NULL, NULL, false, stage, deal_value FROM deals
), marked AS (
    SELECT *, row_number() OVER edits AS n,
           deleted OR lag(deleted, 1, true) OVER edits OR stage IS DISTINCT FROM lag(stage) OVER edits AS breaks
    FROM versions
    WINDOW edits AS (PARTITION BY deal_id ORDER BY changed_at NULLS FIRST, change_id)
), runs AS (
    SELECT deal_id, run, deleted, stage, first(changed_at ORDER BY n) AS valid_from, last(deal_value ORDER BY n) AS deal_value
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY deal_id ORDER BY n) AS run FROM marked)
    GROUP BY ALL
)
SELECT deal_id, (count(*) FILTER (NOT deleted) OVER story)::INT AS spell_no, stage, valid_from,
       lead(valid_from) OVER story AS valid_to, deal_value
FROM runs
WINDOW story AS (PARTITION BY deal_id ORDER BY run)
QUALIFY NOT deleted
