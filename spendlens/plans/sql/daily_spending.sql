-- Total, count, mean, max, min and sample deviation per account and active date.
SELECT account_id, CAST(timestamp AS DATE) AS transaction_date, CAST(sum(amount) AS DECIMAL(25,2)) AS daily_total,
       count(*) AS transaction_count, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction,
       max(amount) AS max_transaction, min(amount) AS min_transaction,
       stddev_samp(CAST(amount AS DOUBLE)) AS std_transaction
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, transaction_date
