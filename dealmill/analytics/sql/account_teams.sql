-- Reps connected through shared clients.
WITH RECURSIVE wins AS (
    SELECT client_id, rep_id, sum(deal_value) AS revenue
    FROM deals JOIN client_accounts USING (client_id) JOIN sales_reps USING (rep_id)
    WHERE stage = 'Closed Won'
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.rep_id, b.rep_id AS other FROM wins a JOIN wins b USING (client_id)
), reaches(rep_id, origin) AS (
    SELECT rep_id, rep_id FROM sales_reps
    UNION
    SELECT other, origin FROM reaches JOIN links USING (rep_id) WHERE origin < other
), members AS (
    SELECT rep_id, min(origin) AS team_id FROM reaches GROUP BY ALL
), teams AS (
    SELECT team_id, count(DISTINCT rep_id) AS team_reps, count(DISTINCT client_id) AS team_clients,
           coalesce(sum(revenue), 0) AS team_revenue
    FROM members LEFT JOIN wins USING (rep_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN teams USING (team_id)
