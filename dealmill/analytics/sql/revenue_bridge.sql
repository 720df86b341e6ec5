-- Each year's change in revenue by kind of client.
WITH yearly AS (
    SELECT client_id, year(close_date) AS yr, coalesce(sum(deal_value), 0) AS amount FROM deals
    WHERE stage = 'Closed Won' AND client_id IS NOT NULL AND close_date IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT * FROM yearly FULL JOIN (SELECT client_id, yr + 1 AS yr, amount AS earlier FROM yearly) USING (client_id, yr)
)
SELECT yr::INT AS yr,
       CASE WHEN yr = first_year THEN 'new' WHEN earlier IS NULL THEN 'returned' WHEN amount IS NULL THEN 'lost'
            WHEN amount > earlier THEN 'grown' WHEN amount < earlier THEN 'shrunk' ELSE 'flat' END AS movement,
       count(*) AS clients, sum(coalesce(amount, 0) - coalesce(earlier, 0)) AS revenue_change
FROM paired JOIN (SELECT client_id, min(yr) AS first_year FROM yearly GROUP BY ALL) USING (client_id)
WHERE yr <= 2024
GROUP BY ALL
