-- Sum and count per account and stored category.
SELECT account_id, category, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS transaction_count
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, category
