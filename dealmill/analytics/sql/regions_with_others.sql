-- The five leading regions, then the rest.
WITH markets AS (
    SELECT region, coalesce(sum(deal_value), 0) AS amount,
           row_number() OVER (ORDER BY coalesce(sum(deal_value), 0) DESC, region NULLS FIRST) AS place
    FROM deals JOIN client_accounts USING (client_id)
    WHERE stage = 'Closed Won'
    GROUP BY region
), folded AS (
    SELECT least(place, 6)::INT AS position, if(place <= 5, region, 'Others') AS market, sum(amount) AS revenue
    FROM markets GROUP BY ALL
)
SELECT *, (round(100000 * revenue / (SELECT nullif(100 * amount, 0) FROM markets WHERE place = 1)) / 10)::DECIMAL(26, 1) AS pct_of_leader
FROM folded
ORDER BY position
