-- Ten most recent transactions per account.
WITH k AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY timestamp DESC, tx_id ASC) AS rank
           FROM ledger WHERE timestamp IS NOT NULL)
SELECT account_id, CAST(rank AS INTEGER) AS rank, tx_id, timestamp, merchant, amount, category FROM k WHERE rank <= 10
