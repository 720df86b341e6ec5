-- Clients connected through nearly equal names. Each code point is first mapped to one byte,
-- since levenshtein counts bytes; that holds for up to 127 different characters in a pair.
WITH RECURSIVE named AS (
    SELECT client_id, state, regexp_replace(replace(lower(client_name), 'ς', 'σ'), '[^\p{L}\p{Nd}]', '', 'g') AS core
    FROM client_accounts WHERE core <> ''
), near AS (
    SELECT x.client_id, y.client_id AS other, x.core AS a, y.core AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM named x JOIN named y USING (state)
    WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
), links AS MATERIALIZED (
    SELECT client_id, other FROM near WHERE levenshtein(translate(a, letters, bytes), translate(b, letters, bytes)) <= 1
), reaches(client_id, origin) AS (
    SELECT client_id, client_id FROM client_accounts
    UNION
    SELECT other, origin FROM reaches JOIN links USING (client_id) WHERE origin < other
)
SELECT client_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reaches
GROUP BY client_id
