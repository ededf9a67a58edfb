-- Count, rounded mean and sample deviation, min, max and sum per account and category.
SELECT account_id, category, count(*) AS transaction_count,
       CAST(round(CAST(CAST(sum(amount) AS DECIMAL(38,10)) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_amount,
       CAST(round(CAST(stddev_samp(CAST(amount AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, category
