-- Summary of the 30-day trend forecast against the historical daily mean.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t, CAST(sum(amount) AS DOUBLE) AS y FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
f AS (SELECT account_id, min(date) AS first, max(date) AS last, count(*) AS n, CAST(sum(t) AS DOUBLE) / count(*) AS hm FROM d GROUP BY account_id),
x AS (SELECT d.account_id, CAST(date_diff('day', f.first, d.date) AS DOUBLE) AS x, y, f.first, f.last, f.n, f.hm
      FROM d JOIN f ON d.account_id IS NOT DISTINCT FROM f.account_id),
fit AS (SELECT account_id, first, last, hm, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt FROM x WHERE n >= 7 GROUP BY ALL),
p AS (SELECT account_id, hm,
             greatest(0.0, icpt + slope * CAST(date_diff('day', first, CAST(last + INTERVAL (h) DAY AS DATE)) AS DOUBLE)) AS v
      FROM fit, range(1, 31) t(h))
SELECT account_id, sum(v) AS forecast_total, avg(v) AS forecast_mean, stddev_samp(v) AS forecast_std,
       min(v) AS forecast_min, max(v) AS forecast_peak, any_value(hm) AS hist_daily_mean,
       CASE WHEN any_value(hm) <= 0 THEN 0.0 ELSE 100.0 * (avg(v) - any_value(hm)) / any_value(hm) END AS pct_change
FROM p GROUP BY account_id
