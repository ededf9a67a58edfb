-- Same account, merchant and amount within 30 x 24 hours either side.
WITH r AS (SELECT tx_id, account_id, amount, timestamp,
                  regexp_replace(lower(merchant), '[^a-z0-9 ]', '', 'g') AS normalized_merchant
           FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL)
SELECT tx_id, account_id, normalized_merchant, amount,
       count(*) OVER (PARTITION BY account_id, normalized_merchant, amount ORDER BY timestamp
                      RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 30 DAY FOLLOWING) AS transaction_count,
       count(*) OVER (PARTITION BY account_id, normalized_merchant, amount ORDER BY timestamp
                      RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 30 DAY FOLLOWING) >= 2 AS is_recurring
FROM r
