SELECT account_id, CAST(date_trunc('month', timestamp) AS DATE) AS statement_month,
       row_number() OVER (PARTITION BY account_id, date_trunc('month', timestamp)
                          ORDER BY timestamp NULLS FIRST, tx_id NULLS FIRST, amount, merchant NULLS FIRST) AS line,
       tx_id, timestamp, merchant, amount,
       sum(amount) OVER (PARTITION BY account_id ORDER BY timestamp, tx_id NULLS FIRST, amount, merchant NULLS FIRST
                         ROWS UNBOUNDED PRECEDING) AS running_total
FROM ledger
WHERE timestamp IS NOT NULL AND amount IS NOT NULL
