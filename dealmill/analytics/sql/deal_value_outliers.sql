-- Values more than three interquartile ranges outside their program's quartiles.
WITH ranked AS (
    SELECT deal_id, program_id, deal_value, row_number() OVER (PARTITION BY program_id ORDER BY deal_value) AS place,
           count(*) OVER (PARTITION BY program_id) AS n
    FROM deals
    WHERE program_id IS NOT NULL AND deal_value IS NOT NULL
), quartiles AS (
    SELECT program_id, max(deal_value) FILTER (place = ceil(0.25 * n)) AS q1, max(deal_value) FILTER (place = ceil(0.75 * n)) AS q3
    FROM ranked GROUP BY ALL
)
SELECT deal_id, program_id, deal_value, q1, q3, if(deal_value < q1, 'low', 'high') AS side
FROM ranked JOIN quartiles USING (program_id)
WHERE deal_value NOT BETWEEN q1 - 3 * (q3::DECIMAL(22, 2) - q1) AND q3 + 3 * (q3::DECIMAL(22, 2) - q1)
