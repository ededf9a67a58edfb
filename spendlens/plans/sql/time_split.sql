-- First 80% of active dates train, the rest test.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date) AS pos, count(*) OVER (PARTITION BY account_id) AS n FROM d)
SELECT account_id, date, CAST(t AS DECIMAL(25,2)) AS daily_total,
       CASE WHEN pos <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM k
