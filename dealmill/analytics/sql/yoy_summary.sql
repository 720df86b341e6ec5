-- The headline figures of 2024 against 2023.
WITH years AS (
    SELECT yr, count(*) FILTER (stage = 'Closed Won') AS won,
           count(*) FILTER (stage IN ('Closed Won', 'Closed Lost')) AS closed,
           (100 * coalesce(sum(deal_value) FILTER (stage = 'Closed Won'), 0))::HUGEINT AS cents
    FROM (VALUES (2023), (2024)) y(yr) LEFT JOIN deals ON year(close_date) = yr
    GROUP BY yr
), fractions AS (
    SELECT yr, 'revenue' AS metric, cents AS n, 100 AS d, 100 AS unit FROM years
    UNION ALL SELECT yr, 'deals_closed', won, 1, 100 FROM years
    UNION ALL SELECT yr, 'avg_deal', cents, 100 * greatest(won, 1), 100 FROM years
    UNION ALL SELECT yr, 'win_rate_pct', 100 * won, nullif(closed, 0), 10 FROM years
)
SELECT metric,
       (round(a.unit * a.n / a.d) / a.unit)::DECIMAL(22, 2) AS current_value,
       (round(b.unit * b.n / b.d) / b.unit)::DECIMAL(22, 2) AS previous_value,
       (round(1000 * (a.n * b.d - b.n * a.d) / nullif(a.d * if(metric = 'win_rate_pct', 100 * b.d, b.n), 0)) / 10)::DECIMAL(26, 1) AS delta
FROM fractions a JOIN fractions b USING (metric)
WHERE a.yr = 2024 AND b.yr = 2023
