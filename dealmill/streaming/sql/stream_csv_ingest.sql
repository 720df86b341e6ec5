-- Good and bad lines per file.
WITH lines AS (
    SELECT file_name, unnest(regexp_split_to_array(line_text, '[\r\n]')) AS line FROM extract_lines
), checked AS (
    SELECT file_name, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [if(x LIKE '"%', x[2:-2], x) FOR x IN raw] AS f,
           coalesce(len(raw) = 10 AND array_to_string(raw, ',') = line AND regexp_full_match(f[1], '[0-9]{1,18}')
                    AND regexp_full_match(f[7], '(-?[0-9]{1,10}(\.[0-9]{1,2})?)?')
                    AND (f[9] = '' OR (f[9] = try_cast(f[9] AS DATE)::VARCHAR AND length(f[9]) = 10)), false) AS good
    FROM lines
    WHERE line NOT IN ('', 'deal_id,client_name,industry,region,state,program,deal_value,stage,close_date,rep')
)
SELECT file_name, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
       coalesce(sum(try_cast(f[7] AS DECIMAL(12, 2))) FILTER (good), 0) AS total_value
FROM checked
GROUP BY ALL
