-- Spending KPIs per account.
WITH k AS (
  SELECT account_id, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS total_transactions,
         CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction,
         quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_transaction,
         stddev_samp(CAST(amount AS DOUBLE)) AS std_transaction, count(DISTINCT CAST(timestamp AS DATE)) AS days
  FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id)
SELECT account_id, total_amount, total_transactions, avg_transaction, median_transaction, std_transaction,
       CAST(total_amount AS DOUBLE) / days AS avg_daily, total_transactions / days AS avg_daily_transactions,
       CASE WHEN avg_transaction <= 0 OR total_transactions <= 1 THEN 0.0 ELSE std_transaction / avg_transaction END
         AS spending_volatility
FROM k
