-- Programs owned together.
WITH owns AS (
    SELECT client_id, program_name, count(*) OVER (PARTITION BY program_name) AS owners
    FROM deals JOIN programs USING (program_id)
    WHERE stage = 'Closed Won' AND client_id IS NOT NULL
    GROUP BY client_id, program_name
)
SELECT a.program_name AS program_a, b.program_name AS program_b, a.owners AS clients_a, b.owners AS clients_b,
       count(*) AS clients_both,
       (round(1000 * clients_both / a.owners) / 10)::DECIMAL(4, 1) AS attach_pct,
       clients_both * (SELECT count(DISTINCT client_id) FROM owns) / (a.owners * b.owners) AS lift
FROM owns a JOIN owns b ON a.client_id = b.client_id AND a.program_name <> b.program_name
GROUP BY program_a, program_b, a.owners, b.owners
