-- 3- and 7-active-day rolling means, partial windows allowed.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT account_id, date, CAST(t AS DECIMAL(25,2)) AS daily_total,
       CAST(sum(t) OVER w3 AS DOUBLE) / count(*) OVER w3 AS rolling_mean_3,
       CAST(sum(t) OVER w7 AS DOUBLE) / count(*) OVER w7 AS rolling_mean_7
FROM d
WINDOW w3 AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
