-- Headline totals per account.
SELECT account_id, count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_amount,
       count(DISTINCT merchant) AS unique_merchants, count(DISTINCT CAST(timestamp AS DATE)) AS active_days
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id
