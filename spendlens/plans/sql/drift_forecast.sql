-- Drift forecast from the last 30 active daily totals.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, CAST(sum(amount) AS DOUBLE) AS y FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date DESC) AS back FROM d),
l AS (SELECT account_id, count(*) AS n, regr_slope(y, CAST(30 - back AS DOUBLE)) AS slope, arg_max(y, date) AS last_value,
             max(date) AS last, stddev_pop(y) AS sd
      FROM k WHERE back <= 30 GROUP BY account_id)
SELECT account_id, CAST(last + INTERVAL (h) DAY AS DATE) AS date, last_value + slope * h AS predicted_amount,
       last_value + slope * h - 1.96 * sd AS lower_bound, last_value + slope * h + 1.96 * sd AS upper_bound,
       CASE WHEN slope > 0 THEN 'increasing' WHEN slope < 0 THEN 'decreasing' ELSE 'stable' END AS trend
FROM l, range(1, 31) t(h) WHERE n >= 30
