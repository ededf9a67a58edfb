-- Recommendation rules raised per account: risk, unusual spending, seasonality, category growth.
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
             LEFT JOIN cf ON k.account_id IS NOT DISTINCT FROM cf.account_id),
risk AS (SELECT account_id, volatility_factor, large_factor, concentration_factor, weekend_factor,
       CASE WHEN weekend_factor IS NULL THEN (volatility_factor + large_factor + concentration_factor) / 3
            ELSE (volatility_factor + large_factor + concentration_factor + weekend_factor) / 4 END AS risk_score
FROM f),
st AS (SELECT account_id, count(*) AS n, CAST(sum(amount) AS DOUBLE) / count(*) AS m,
              stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM r GROUP BY account_id),
z AS (SELECT r.account_id, count(*) AS k FROM r JOIN st ON r.account_id IS NOT DISTINCT FROM st.account_id
      WHERE st.sd IS NOT NULL AND st.sd <> 0 AND abs((CAST(r.amount AS DOUBLE) - st.m) / st.sd) > 2.5
      GROUP BY r.account_id),
mm AS (SELECT account_id, month(timestamp) AS mo, CAST(sum(amount) AS DOUBLE) / count(*) AS v FROM r GROUP BY ALL),
sea AS (SELECT account_id, CASE WHEN avg(v) = 0 THEN NULL ELSE 100.0 * (max(v) - min(v)) / avg(v) END AS var_pct
        FROM mm GROUP BY account_id),
cm AS (SELECT account_id, CAST(date_trunc('month', timestamp) AS DATE) AS mon, category, sum(amount) AS t
       FROM r WHERE category IS NOT NULL GROUP BY ALL),
ms AS (SELECT account_id, list_sort(list_distinct(list(mon))) AS ms FROM cm GROUP BY account_id),
lt AS (SELECT account_id, ms[-2] AS pm, ms[-1] AS lm FROM ms WHERE len(ms) >= 2),
gr AS (SELECT cm.account_id, cm.category, coalesce(sum(t) FILTER (WHERE mon = lt.pm), 0) AS pt,
              coalesce(sum(t) FILTER (WHERE mon = lt.lm), 0) AS ltt
       FROM cm JOIN lt ON cm.account_id IS NOT DISTINCT FROM lt.account_id GROUP BY cm.account_id, cm.category),
g AS (SELECT DISTINCT account_id FROM gr
      WHERE NOT (pt = 0 AND ltt = 0) AND (pt = 0 OR CAST(ltt - pt AS DOUBLE) / CAST(pt AS DOUBLE) > 0.2)),
acc AS (SELECT st.account_id, st.n, risk.risk_score, coalesce(z.k, 0) AS k, sea.var_pct,
               g.account_id IS NOT NULL OR (g.account_id IS NULL AND st.account_id IS NULL AND EXISTS
                 (SELECT 1 FROM g WHERE g.account_id IS NULL)) AS grows
        FROM st LEFT JOIN risk ON st.account_id IS NOT DISTINCT FROM risk.account_id
                LEFT JOIN z ON st.account_id IS NOT DISTINCT FROM z.account_id
                LEFT JOIN sea ON st.account_id IS NOT DISTINCT FROM sea.account_id
                LEFT JOIN g ON st.account_id IS NOT DISTINCT FROM g.account_id)
SELECT account_id, 'high_risk' AS rule, 'high' AS priority FROM acc WHERE risk_score > 70
UNION ALL SELECT account_id, 'unusual_spending', 'medium' FROM acc WHERE k > 0.05 * n
UNION ALL SELECT account_id, 'seasonal_pattern', 'low' FROM acc WHERE var_pct > 50
UNION ALL SELECT account_id, 'category_growth', 'medium' FROM acc WHERE grows
