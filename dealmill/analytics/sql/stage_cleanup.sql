-- Every stage text and its standard spelling.
WITH standard(name) AS (
    VALUES ('Lead'), ('Qualified'), ('Proposal'), ('Negotiation'), ('Closed Won'), ('Closed Lost'), ('In Progress')
)
SELECT stage AS raw_stage, coalesce(name, stage) AS clean_stage,
       CASE WHEN name = stage THEN 'standard' WHEN name IS NOT NULL THEN 'respelled' ELSE 'unknown' END AS status,
       count(*) AS deals, sum(deal_value) AS total_value
FROM deals LEFT JOIN standard
  ON lower(name) = lower(regexp_replace(trim(stage, ' '), ' +', ' ', 'g')) AND strlen(stage) = length(stage)
GROUP BY ALL
