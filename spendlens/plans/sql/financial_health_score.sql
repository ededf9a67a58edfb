-- Health score per account: mean of four clamped parts.
WITH r AS (SELECT * FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
k AS (SELECT account_id, count(*) AS n, CAST(sum(amount) AS DOUBLE) / count(*) AS mean,
             stddev_samp(CAST(amount AS DOUBLE)) AS sd, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS med,
             CAST(sum(amount) AS DECIMAL(25,2)) AS total, count(DISTINCT CAST(timestamp AS DATE)) AS days,
             CAST(sum(amount) FILTER (WHERE isodow(timestamp) >= 6) AS DOUBLE) / count(*) FILTER (WHERE isodow(timestamp) >= 6) AS we,
             CAST(sum(amount) FILTER (WHERE isodow(timestamp) < 6) AS DOUBLE) / count(*) FILTER (WHERE isodow(timestamp) < 6) AS wd,
             count(*) FILTER (WHERE isodow(timestamp) >= 6) AS nwe, count(*) FILTER (WHERE isodow(timestamp) < 6) AS nwd
      FROM r GROUP BY account_id),
c AS (SELECT account_id, category, sum(amount) AS t FROM r WHERE category IS NOT NULL GROUP BY ALL),
g AS (SELECT account_id, sum(t) AS s, max(t) AS top FROM c GROUP BY account_id),
h AS (SELECT c.account_id, sum(pow(CAST(c.t AS DOUBLE) / CAST(g.s AS DOUBLE), 2)) FILTER (WHERE g.s <> 0) AS hhi_raw
      FROM c JOIN g ON c.account_id IS NOT DISTINCT FROM g.account_id GROUP BY c.account_id),
p AS (SELECT k.*, g.s AS cat_sum, g.top AS cat_top, h.hhi_raw,
             CASE WHEN mean <= 0 OR n <= 1 OR sd IS NULL THEN 0.0 ELSE sd / mean END AS vol,
             CASE WHEN g.s IS NULL OR g.s = 0 THEN 0.5 ELSE h.hhi_raw END AS hhi,
             CASE WHEN nwe = 0 OR nwd = 0 OR wd = 0 THEN 0.0 ELSE 100.0 * (we - wd) / wd END AS prem
      FROM k LEFT JOIN g ON k.account_id IS NOT DISTINCT FROM g.account_id
             LEFT JOIN h ON k.account_id IS NOT DISTINCT FROM h.account_id),
q AS (SELECT *, greatest(0.0, least(100.0, 100 - 50 * vol)) AS consistency,
             greatest(0.0, least(100.0, 100 - 200 * hhi)) AS diversification,
             greatest(0.0, least(100.0, 100 - abs(prem) / 2)) AS weekend_control,
             CASE WHEN med > 0 THEN greatest(0.0, least(100.0, 100 - 50 * abs(mean / med - 1.5))) ELSE 50.0 END AS transaction_balance
      FROM p)
SELECT account_id, consistency, diversification, weekend_control, transaction_balance,
       (consistency + diversification + weekend_control + transaction_balance) / 4 AS health_score
FROM q
