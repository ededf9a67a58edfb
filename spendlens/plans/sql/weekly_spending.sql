-- Total, count, mean, max, min and sample deviation per account and period.
SELECT account_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, count(*) AS weekly_transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS weekly_total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS weekly_avg, max(amount) AS weekly_max, min(amount) AS weekly_min,
       stddev_samp(CAST(amount AS DOUBLE)) AS weekly_std
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, week_start
