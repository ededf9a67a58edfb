-- Mean by weekday name and by hour, sum by month of year, per account.
SELECT account_id, 'day_of_week' AS dimension, dayname(timestamp) AS bucket,
       CAST(sum(amount) AS DOUBLE) / count(*) AS value
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id, bucket
UNION ALL
SELECT account_id, 'hour', CAST(hour(timestamp) AS VARCHAR), CAST(sum(amount) AS DOUBLE) / count(*)
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id, hour(timestamp)
UNION ALL
SELECT account_id, 'month', CAST(month(timestamp) AS VARCHAR), CAST(sum(amount) AS DOUBLE)
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id, month(timestamp)
