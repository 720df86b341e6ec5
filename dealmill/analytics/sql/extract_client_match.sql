-- Typed names against all clients of the same state. Each code point is first mapped to one byte,
-- since levenshtein counts bytes; that holds for up to 127 different characters in a pair.
WITH typed AS (
    SELECT client_name, state, count(*) AS extract_rows, regexp_replace(replace(lower(client_name), 'ς', 'σ'), '[^\p{L}\p{Nd}]', '', 'g') AS a
    FROM flat_deals WHERE client_name IS NOT NULL GROUP BY client_name, state
), known AS (
    SELECT client_id, state, regexp_replace(replace(lower(client_name), 'ς', 'σ'), '[^\p{L}\p{Nd}]', '', 'g') AS b FROM client_accounts
), near AS (
    SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM typed JOIN known USING (state)
    WHERE a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
), matches AS (
    SELECT client_name, state, client_id, levenshtein(translate(a, letters, bytes), translate(b, letters, bytes)) AS edits
    FROM near WHERE edits <= 1
)
SELECT client_name, state, extract_rows, count(client_id) AS candidates,
       first(client_id ORDER BY edits, client_id) AS client_id, min(edits)::INT AS distance
FROM typed LEFT JOIN matches USING (client_name, state)
GROUP BY client_name, state, extract_rows
