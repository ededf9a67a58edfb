-- Thirteen anomaly features and the one-hot category vector per transaction.
WITH r AS (SELECT * FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
v AS (SELECT coalesce(list_sort(list_distinct(list(category))), []) AS vocab FROM r)
SELECT tx_id, CAST(amount AS DOUBLE) AS amount, CAST(abs(amount) AS DOUBLE) AS amount_abs,
       CAST(amount < 0 AS INTEGER) AS is_expense, CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week, CAST(day(timestamp) AS INTEGER) AS day_of_month,
       CAST(month(timestamp) AS INTEGER) AS month, CAST(isodow(timestamp) >= 6 AS INTEGER) AS is_weekend,
       CAST(sum(amount) OVER w AS DOUBLE) / count(*) OVER w AS amount_7d_mean,
       coalesce(stddev_samp(CAST(amount AS DOUBLE)) OVER w, 0.0) AS amount_7d_std,
       CAST(max(amount) OVER w AS DOUBLE) AS amount_7d_max, CAST(min(amount) OVER w AS DOUBLE) AS amount_7d_min,
       CASE WHEN merchant IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY account_id, merchant) END AS merchant_frequency,
       list_transform(v.vocab, lambda c: CASE WHEN c = r.category THEN 1.0 ELSE 0.0 END) AS category_onehot
FROM r, v
WINDOW w AS (PARTITION BY account_id ORDER BY timestamp, tx_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
