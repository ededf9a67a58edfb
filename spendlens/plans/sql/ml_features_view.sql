-- Per-transaction calendar parts, log amount, lag ratio and difference, and rank within the day.
SELECT tx_id, account_id, timestamp, amount, CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timestamp) AS INTEGER) AS day_of_week, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(day(timestamp) AS INTEGER) AS day_of_month,
       CASE WHEN amount > -1 THEN ln(CAST(amount AS DOUBLE) + 1) END AS log_amount,
       CASE WHEN lag(amount) OVER w = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(lag(amount) OVER w AS DOUBLE) END AS amount_ratio,
       CAST(amount - lag(amount) OVER w AS DECIMAL(16,2)) AS amount_diff,
       CAST(row_number() OVER (PARTITION BY account_id, CAST(timestamp AS DATE) ORDER BY timestamp, tx_id) AS INTEGER) AS daily_transaction_rank
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY timestamp, tx_id)
