-- Statistics over this and up to six earlier transactions of the account.
SELECT tx_id, account_id,
       CAST(sum(amount) OVER w AS DOUBLE) / count(*) OVER w AS amount_7d_mean,
       coalesce(stddev_samp(CAST(amount AS DOUBLE)) OVER w, 0.0) AS amount_7d_std,
       max(amount) OVER w AS amount_7d_max, min(amount) OVER w AS amount_7d_min
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY timestamp, tx_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
