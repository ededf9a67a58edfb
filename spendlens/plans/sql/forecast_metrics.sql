-- Trend fitted on the first 80% of active dates, scored on the rest.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, CAST(sum(amount) AS DOUBLE) AS y FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date) AS pos, count(*) OVER (PARTITION BY account_id) AS n,
             CAST(date_diff('day', min(date) OVER (PARTITION BY account_id), date) AS DOUBLE) AS x FROM d),
s AS (SELECT *, CASE WHEN pos <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM k),
fit AS (SELECT account_id, count(*) AS ntrain, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt
        FROM s WHERE split = 'train' GROUP BY account_id),
t AS (SELECT s.account_id, s.y, greatest(0.0, fit.icpt + fit.slope * s.x) AS p
      FROM s JOIN fit ON s.account_id IS NOT DISTINCT FROM fit.account_id WHERE s.split = 'test' AND fit.ntrain >= 7)
SELECT account_id, count(*) AS n_pairs, count(*) FILTER (WHERE y = 0) AS zero_actuals,
       100.0 * avg(abs(y - p) / abs(y)) FILTER (WHERE y <> 0) AS mape, avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1.0 - avg((y - p) * (y - p)) / var_pop(y) END AS r2
FROM t GROUP BY account_id
