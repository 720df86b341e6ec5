-- A lifetime summary of each client.
WITH last_reps AS (
    SELECT client_id, rep_id AS last_rep_id FROM deals
    WHERE stage = 'Closed Won' AND close_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY close_date DESC, deal_id DESC) = 1
), top_programs AS (
    SELECT client_id, program_name AS top_program FROM deals JOIN programs USING (program_id)
    WHERE stage = 'Closed Won'
    GROUP BY client_id, program_name
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY coalesce(sum(deal_value), 0) DESC, program_name) = 1
), totals AS (
    SELECT client_id, client_name,
           count(*) FILTER (stage = 'Closed Won') AS won,
           count(*) FILTER (stage = 'Closed Lost') AS lost,
           count(deal_id) - won - lost AS open_deals,
           coalesce(sum(deal_value) FILTER (stage = 'Closed Won'), 0) AS revenue,
           min(close_date) FILTER (stage = 'Closed Won') AS first_win,
           max(close_date) FILTER (stage = 'Closed Won') AS last_win
    FROM client_accounts LEFT JOIN deals USING (client_id)
    GROUP BY client_id, client_name
)
SELECT * FROM totals LEFT JOIN last_reps USING (client_id) LEFT JOIN top_programs USING (client_id)
