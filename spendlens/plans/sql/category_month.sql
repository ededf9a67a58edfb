-- Sum, count and mean per account, category and month from 2024-01-01.
SELECT account_id, category, CAST(date_trunc('month', timestamp) AS DATE) AS month_start,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS transaction_count,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM ledger WHERE amount IS NOT NULL AND timestamp >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY account_id, category, month_start
