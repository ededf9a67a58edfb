-- Month-to-date spend against the monthly budget, as of 2024-09-15.
WITH s AS (SELECT account_id, sum(amount) AS spend FROM ledger
           WHERE amount IS NOT NULL AND account_id IS NOT NULL
             AND timestamp >= TIMESTAMP '2024-09-01 00:00:00' AND timestamp < TIMESTAMP '2024-09-16 00:00:00'
           GROUP BY account_id),
a AS (SELECT account_id, coalesce(monthly_budget, CAST(2000 AS DECIMAL(12,2))) AS budget FROM accounts)
SELECT a.account_id, a.budget, CAST(coalesce(s.spend, 0) AS DECIMAL(25,2)) AS month_spend,
       CAST(coalesce(s.spend, 0) AS DOUBLE) / 15 * 30 AS projected_spend,
       CASE WHEN a.budget <= 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(s.spend, 0) AS DOUBLE) / CAST(a.budget AS DOUBLE) END AS pct_used,
       CASE WHEN a.budget <= 0 THEN 0.0 ELSE 100.0 * (CAST(coalesce(s.spend, 0) AS DOUBLE) / 15 * 30) / CAST(a.budget AS DOUBLE) END AS pct_projected,
       CAST(a.budget - coalesce(s.spend, 0) AS DECIMAL(26,2)) AS remaining
FROM a LEFT JOIN s ON a.account_id = s.account_id
