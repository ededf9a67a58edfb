-- Count and sum per account and yyyy-MM month.
SELECT account_id, strftime(timestamp, '%Y-%m') AS month, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id, month
