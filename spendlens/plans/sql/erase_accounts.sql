-- Rows per table before and after the closed accounts and the unnamed copies of their transactions are erased.
WITH gone AS (SELECT account_id FROM accounts WHERE status = 'closed'),
ids AS (SELECT tx_id FROM ledger WHERE account_id IN (SELECT account_id FROM gone) AND tx_id IS NOT NULL
        UNION SELECT tx_id FROM raw_transactions WHERE account_id IN (SELECT account_id FROM gone) AND tx_id IS NOT NULL),
r AS (SELECT 'accounts' AS table_name, account_id, NULL AS tx_id FROM accounts
      UNION ALL SELECT 'ledger', account_id, tx_id FROM ledger
      UNION ALL SELECT 'raw_transactions', account_id, tx_id FROM raw_transactions
      UNION ALL SELECT 'model_runs', account_id, NULL FROM model_runs),
e AS (SELECT table_name, account_id IS NOT NULL AND account_id IN (SELECT account_id FROM gone)
             OR account_id IS NULL AND tx_id IS NOT NULL AND tx_id IN (SELECT tx_id FROM ids) AS erased FROM r)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_erased, count(*) FILTER (WHERE NOT erased) AS rows_after
FROM e GROUP BY table_name
