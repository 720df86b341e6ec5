-- Every deal's names and values after the merge, and what the merge did to it.
WITH standard(name) AS (
    VALUES ('Lead'), ('Qualified'), ('Proposal'), ('Negotiation'), ('Closed Won'), ('Closed Lost'), ('In Progress')
), sent AS (
    SELECT deal_id, client_name, if(client_name IS NULL, NULL, industry) AS industry,
           if(client_name IS NULL, NULL, region) AS region, if(client_name IS NULL, NULL, state) AS state,
           program, deal_value, coalesce(name, stage) AS stage, close_date, rep
    FROM flat_deals LEFT JOIN standard
      ON lower(name) = lower(regexp_replace(trim(stage, ' '), ' +', ' ', 'g')) AND strlen(stage) = length(stage)
    WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY row_id DESC) = 1
), held AS (
    SELECT deal_id, client_name, industry, c.region, state, program_name AS program, deal_value, stage, close_date, full_name AS rep
    FROM deals LEFT JOIN client_accounts c USING (client_id) LEFT JOIN programs USING (program_id) LEFT JOIN sales_reps USING (rep_id)
)
SELECT sent.deal_id,
       CASE WHEN held.deal_id IS NULL THEN 'inserted' WHEN sent IS NOT DISTINCT FROM held THEN 'unchanged' ELSE 'updated' END AS action,
       sent.* EXCLUDE (deal_id)
FROM sent LEFT JOIN held ON held.deal_id = sent.deal_id
UNION ALL
SELECT deal_id, 'kept', * EXCLUDE (deal_id) FROM held ANTI JOIN sent USING (deal_id)
