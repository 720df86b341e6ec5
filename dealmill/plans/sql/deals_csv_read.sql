-- Each raw line as a typed record or a problem.
WITH split AS (
    SELECT line_id, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM extract_lines
    WHERE line_text NOT IN ('', 'deal_id,client_name,industry,region,state,program,deal_value,stage,close_date,rep')
), checked AS (
    SELECT line_id,
           CASE WHEN len(raw) <> 10 OR array_to_string(raw, ',') <> line_text THEN 'fields'
                WHEN NOT regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}') THEN 'deal_id'
                WHEN NOT regexp_full_match(f[7], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'deal_value'
                WHEN f[9] IS DISTINCT FROM try_cast(f[9] AS DATE)::VARCHAR OR length(f[9]) <> 10 THEN 'close_date' END AS problem,
           if(problem IS NULL, f, NULL) AS g
    FROM split
)
SELECT line_id, problem, g[1]::BIGINT AS deal_id, g[2] AS client_name, g[3] AS industry, g[4] AS region, g[5] AS state,
       g[6] AS program, g[7]::DECIMAL(12, 2) AS deal_value, g[8] AS stage, g[9]::DATE AS close_date, g[10] AS rep
FROM checked
