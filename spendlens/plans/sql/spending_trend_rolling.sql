-- 7- and 30-active-day moving averages, null until full.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT account_id, date, CAST(t AS DECIMAL(25,2)) AS daily_total,
       CASE WHEN count(*) OVER w7 = 7 THEN CAST(sum(t) OVER w7 AS DOUBLE) / 7 END AS ma_7,
       CASE WHEN count(*) OVER w30 = 30 THEN CAST(sum(t) OVER w30 AS DOUBLE) / 30 END AS ma_30
FROM d
WINDOW w7 AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
