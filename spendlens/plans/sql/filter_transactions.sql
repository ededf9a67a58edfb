-- Grocery rows from 2024-03-01 through 2024-05-31 with amounts 10 to 500.
SELECT * FROM ledger
WHERE timestamp >= TIMESTAMP '2024-03-01 00:00:00' AND timestamp < TIMESTAMP '2024-06-01 00:00:00'
  AND category = 'grocery' AND amount BETWEEN 10 AND 500
