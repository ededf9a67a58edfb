-- Daily history stacked with the 30-day trend forecast.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, CAST(sum(amount) AS DOUBLE) AS y FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
f AS (SELECT account_id, min(date) AS first, max(date) AS last, count(*) AS n FROM d GROUP BY account_id),
x AS (SELECT d.account_id, CAST(date_diff('day', f.first, d.date) AS DOUBLE) AS x, y, f.first, f.last, f.n
      FROM d JOIN f ON d.account_id IS NOT DISTINCT FROM f.account_id),
fit AS (SELECT account_id, first, last, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt FROM x WHERE n >= 7 GROUP BY ALL)
SELECT account_id, date, y AS amount, 'Historical' AS type FROM d
UNION ALL
SELECT account_id, CAST(last + INTERVAL (h) DAY AS DATE),
       greatest(0.0, icpt + slope * CAST(date_diff('day', first, CAST(last + INTERVAL (h) DAY AS DATE)) AS DOUBLE)), 'Predicted'
FROM fit, range(1, 31) t(h)
