-- Budget, weekend and volatility alerts per account, as of 2024-09-15.
WITH s AS (SELECT account_id, sum(amount) AS spend FROM ledger
           WHERE amount IS NOT NULL AND account_id IS NOT NULL
             AND timestamp >= TIMESTAMP '2024-09-01 00:00:00' AND timestamp < TIMESTAMP '2024-09-16 00:00:00'
           GROUP BY account_id),
b AS (SELECT a.account_id, coalesce(a.monthly_budget, CAST(2000 AS DECIMAL(12,2))) AS budget, coalesce(s.spend, 0) AS spend
      FROM accounts a LEFT JOIN s ON a.account_id = s.account_id),
p AS (SELECT account_id, CASE WHEN budget <= 0 THEN 0.0 ELSE 100.0 * CAST(spend AS DOUBLE) / CAST(budget AS DOUBLE) END AS used,
             CASE WHEN budget <= 0 THEN 0.0 ELSE 100.0 * (CAST(spend AS DOUBLE) / 15 * 30) / CAST(budget AS DOUBLE) END AS proj
      FROM b),
k AS (SELECT account_id, count(*) AS n, CAST(sum(amount) AS DOUBLE) / count(*) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS sd,
             CAST(sum(amount) FILTER (WHERE isodow(timestamp) >= 6) AS DOUBLE) / count(*) FILTER (WHERE isodow(timestamp) >= 6) AS we,
             CAST(sum(amount) FILTER (WHERE isodow(timestamp) < 6) AS DOUBLE) / count(*) FILTER (WHERE isodow(timestamp) < 6) AS wd,
             count(*) FILTER (WHERE isodow(timestamp) >= 6) AS nwe, count(*) FILTER (WHERE isodow(timestamp) < 6) AS nwd
      FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id),
j AS (SELECT p.*, CASE WHEN k.nwe > 0 AND k.nwd > 0 AND k.wd <> 0 THEN 100.0 * (k.we - k.wd) / k.wd END AS prem,
             CASE WHEN k.mean > 0 AND k.n >= 2 THEN k.sd / k.mean END AS vol
      FROM p LEFT JOIN k ON p.account_id = k.account_id)
SELECT account_id, 'budget_used' AS alert, 'danger' AS severity FROM j WHERE used > 80
UNION ALL SELECT account_id, 'budget_projected', 'warning' FROM j WHERE used <= 80 AND proj > 100
UNION ALL SELECT account_id, 'weekend_premium', 'warning' FROM j WHERE prem > 50
UNION ALL SELECT account_id, 'volatility', 'warning' FROM j WHERE vol > 1.5
