-- Days from creation to a win or a loss.
WITH lengths AS (
    SELECT program_name, stage, close_date - created_at AS days,
           row_number() OVER (PARTITION BY program_name, stage ORDER BY close_date - created_at) AS place,
           count(*) OVER (PARTITION BY program_name, stage) AS n
    FROM deals JOIN programs USING (program_id)
    WHERE stage IN ('Closed Won', 'Closed Lost') AND close_date >= created_at
)
SELECT program_name, stage, count(*) AS deals,
       (round(10 * sum(days) / count(*)) / 10)::DECIMAL(10, 1) AS mean_days,
       (max(days) FILTER (place = ceil(0.5 * n)))::INT AS median_days,
       (max(days) FILTER (place = ceil(0.9 * n)))::INT AS p90_days
FROM lengths
GROUP BY program_name, stage
