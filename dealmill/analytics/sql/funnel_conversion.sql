-- How many of the deals created in 2024 reached each step.
WITH steps(position, stage) AS (
    VALUES (1, 'Lead'), (2, 'Qualified'), (3, 'Proposal'), (4, 'Negotiation'), (5, 'Closed Won')
), progress AS (
    SELECT coalesce(position, 1) AS furthest FROM deals LEFT JOIN steps USING (stage) WHERE year(created_at) = 2024
), counted AS (
    SELECT *, (SELECT count(*) FROM progress WHERE furthest >= position) AS reached FROM steps
)
SELECT *,
       (round(1000 * reached / nullif(first(reached) OVER (ORDER BY position), 0)) / 10)::DECIMAL(4, 1) AS pct_of_leads,
       (round(1000 * reached / nullif(lag(reached) OVER (ORDER BY position), 0)) / 10)::DECIMAL(4, 1) AS pct_of_previous
FROM counted
ORDER BY position
