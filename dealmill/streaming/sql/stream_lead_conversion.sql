-- New deals won within 720 hours, per week and program.
WITH starts AS (
    SELECT * FROM deal_changes WHERE op = 'insert'
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at, change_id) = 1
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM deal_changes c
        WHERE c.deal_id = s.deal_id AND c.op <> 'delete' AND c.stage = 'Closed Won'
          AND c.changed_at BETWEEN s.changed_at AND s.changed_at + INTERVAL 720 HOUR
    ) AS converts
    FROM starts s
)
SELECT date_trunc('week', changed_at)::DATE AS week_start, program_id, count(*) AS started, count(*) FILTER (converts) AS converted,
       (round(1000 * converted / started) / 10)::DECIMAL(4, 1) AS conversion_pct
FROM judged
GROUP BY week_start, program_id
