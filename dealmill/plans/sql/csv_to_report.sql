-- Won revenue of 2024 from the last good record of each deal.
WITH split AS (
    SELECT line_id, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM extract_lines
), loaded AS MATERIALIZED (
    SELECT f FROM split
    WHERE len(raw) = 10 AND array_to_string(raw, ',') = line_text AND regexp_full_match(f[1], '[0-9]{1,18}')
      AND (f[7] IS NULL OR regexp_full_match(f[7], '-?[0-9]{1,10}(\.[0-9]{1,2})?'))
      AND (f[9] IS NULL OR (f[9] = try_cast(f[9] AS DATE)::VARCHAR AND length(f[9]) = 10))
    QUALIFY row_number() OVER (PARTITION BY try_cast(f[1] AS BIGINT) ORDER BY line_id DESC) = 1
)
SELECT f[9][:7] AS month, f[6] AS program, if(f[2] IS NULL, NULL, f[4]) AS region,
       sum(f[7]::DECIMAL(12, 2)) AS revenue, count(*) AS deals, count(DISTINCT f[2:5]) FILTER (f[2] IS NOT NULL) AS clients
FROM loaded
WHERE regexp_full_match(lower(f[8]), ' *closed +won *') AND f[9] LIKE '2024-%'
GROUP BY ALL
