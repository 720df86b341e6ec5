-- The deals that close in the second half of 2024.
SELECT * FROM deals WHERE close_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
