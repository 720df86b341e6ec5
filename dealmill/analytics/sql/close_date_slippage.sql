-- Moves of the planned close date between consecutive edits of an open deal.
WITH plans AS (
    SELECT DISTINCT deal_id, changed_at, change_id, rep_id,
           if(op = 'delete' OR stage IN ('Closed Won', 'Closed Lost'), NULL, close_date) AS planned
    FROM deal_changes
), moves AS (
    SELECT *, planned - lag(planned) OVER (PARTITION BY deal_id ORDER BY changed_at, change_id) AS days FROM plans
)
SELECT rep_id, count(DISTINCT deal_id) AS deals, count(*) FILTER (days > 0) AS pushed_out,
       count(*) FILTER (days < 0) AS pulled_in, sum(days)::BIGINT AS net_days
FROM moves
WHERE days <> 0
GROUP BY rep_id
