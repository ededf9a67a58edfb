-- Five largest categories per account.
WITH s AS (SELECT account_id, category, sum(amount) AS t, count(*) AS n FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY t DESC, category ASC NULLS LAST) AS rank FROM s)
SELECT account_id, CAST(rank AS INTEGER) AS rank, category, CAST(t AS DECIMAL(25,2)) AS total_amount, n AS transaction_count
FROM k WHERE rank <= 5
