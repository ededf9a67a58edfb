-- Risk factors and their mean per account (not capped).
WITH r AS (SELECT * FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t FROM r GROUP BY ALL),
dv AS (SELECT account_id, CAST(sum(t) AS DOUBLE) / count(*) AS dm, stddev_samp(CAST(t AS DOUBLE)) AS dsd FROM d GROUP BY account_id),
k AS (SELECT account_id, CAST(sum(amount) AS DOUBLE) / count(*) AS mean, sum(amount) AS s,
             CAST(sum(amount) FILTER (WHERE isodow(timestamp) >= 6) AS DOUBLE) / count(*) FILTER (WHERE isodow(timestamp) >= 6) AS we,
             CAST(sum(amount) FILTER (WHERE isodow(timestamp) < 6) AS DOUBLE) / count(*) FILTER (WHERE isodow(timestamp) < 6) AS wd,
             count(*) FILTER (WHERE isodow(timestamp) >= 6) AS nwe, count(*) FILTER (WHERE isodow(timestamp) < 6) AS nwd
      FROM r GROUP BY account_id),
l AS (SELECT r.account_id, 100.0 * count(*) FILTER (WHERE CAST(r.amount AS DOUBLE) > 3 * k.mean) / count(*) AS large_factor
      FROM r JOIN k ON r.account_id IS NOT DISTINCT FROM k.account_id GROUP BY r.account_id),
c AS (SELECT account_id, category, sum(amount) AS t FROM r WHERE category IS NOT NULL GROUP BY ALL),
cf AS (SELECT c.account_id, 100.0 * sum(pow(CAST(c.t AS DOUBLE) / CAST(k.s AS DOUBLE), 2)) FILTER (WHERE k.s <> 0) AS conc
       FROM c JOIN k ON c.account_id IS NOT DISTINCT FROM k.account_id GROUP BY c.account_id),
f AS (SELECT k.account_id,
             CASE WHEN dv.dm > 0 THEN CASE WHEN dv.dsd IS NULL THEN NULL ELSE least(100.0, 100.0 * dv.dsd / dv.dm) END ELSE 0.0 END AS volatility_factor,
             l.large_factor, coalesce(cf.conc, 0.0) AS concentration_factor,
             CASE WHEN k.nwd > 0 AND k.wd > 0 THEN CASE WHEN k.nwe = 0 THEN 0.0 ELSE greatest(0.0, 100.0 * (k.we - k.wd) / k.wd) END END AS weekend_factor
      FROM k JOIN dv ON k.account_id IS NOT DISTINCT FROM dv.account_id
             JOIN l ON k.account_id IS NOT DISTINCT FROM l.account_id
             LEFT JOIN cf ON k.account_id IS NOT DISTINCT FROM cf.account_id)
SELECT account_id, volatility_factor, large_factor, concentration_factor, weekend_factor,
       CASE WHEN weekend_factor IS NULL THEN (volatility_factor + large_factor + concentration_factor) / 3
            ELSE (volatility_factor + large_factor + concentration_factor + weekend_factor) / 4 END AS risk_score
FROM f
