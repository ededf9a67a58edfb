-- Daily measures per account and active date.
SELECT account_id, CAST(timestamp AS DATE) AS date, CAST(sum(amount) AS DECIMAL(25,2)) AS daily_sum,
       count(*) AS daily_count, CAST(sum(amount) AS DOUBLE) / count(*) AS daily_mean,
       coalesce(stddev_samp(CAST(amount AS DOUBLE)), 0.0) AS daily_std,
       count(DISTINCT merchant) AS unique_merchants, CAST(sum(abs(amount)) AS DECIMAL(25,2)) AS daily_abs_sum
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, date
