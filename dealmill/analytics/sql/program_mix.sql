-- Revenue shares in whole percent.
SELECT *, program_name || ' ' || pct_share || '%' AS label
FROM (
    SELECT program_name, round(10000 * sum(deal_value) / nullif(100 * sum(sum(deal_value)) OVER (), 0))::BIGINT AS pct_share
    FROM deals JOIN programs USING (program_id)
    WHERE stage = 'Closed Won'
    GROUP BY program_name
)
