-- Total, count, mean, max, min and sample deviation per account and period.
SELECT account_id, CAST(date_trunc('month', timestamp) AS DATE) AS month_start, count(*) AS monthly_transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS monthly_total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS monthly_avg, max(amount) AS monthly_max, min(amount) AS monthly_min,
       stddev_samp(CAST(amount AS DOUBLE)) AS monthly_std
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, month_start
