-- Each client's wins in order.
SELECT deal_id, client_id, close_date, row_number() OVER history AS purchase_no,
       (close_date - lag(close_date) OVER history)::INT AS days_since_previous,
       sum(coalesce(deal_value, 0)) OVER history AS revenue_to_date
FROM deals
WHERE stage = 'Closed Won' AND client_id IS NOT NULL AND close_date IS NOT NULL
WINDOW history AS (PARTITION BY client_id ORDER BY close_date, deal_id)
