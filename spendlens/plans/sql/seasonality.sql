-- Monthly means, peak and low months and the variation per account.
WITH m AS (SELECT account_id, month(timestamp) AS m, CAST(sum(amount) AS DOUBLE) / count(*) AS v
           FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT account_id, CAST(arg_min(m, (-v, m)) AS INTEGER) AS peak_month, max(v) AS peak_avg,
       CAST(arg_min(m, (v, m)) AS INTEGER) AS low_month, min(v) AS low_avg,
       CASE WHEN avg(v) = 0 THEN NULL ELSE 100.0 * (max(v) - min(v)) / avg(v) END AS variation_pct
FROM m GROUP BY account_id
