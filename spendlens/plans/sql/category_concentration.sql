-- Top category, its share and the Herfindahl index per account.
WITH c AS (SELECT account_id, category, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
g AS (SELECT account_id, sum(t) AS s FROM c GROUP BY account_id),
j AS (SELECT c.*, g.s FROM c JOIN g ON c.account_id IS NOT DISTINCT FROM g.account_id)
SELECT account_id, arg_min(category, (-t, category)) AS top_category, CAST(max(t) AS DECIMAL(25,2)) AS top_category_amount,
       CASE WHEN any_value(s) = 0 THEN NULL ELSE 100.0 * CAST(max(t) AS DOUBLE) / CAST(any_value(s) AS DOUBLE) END AS top_category_pct,
       CASE WHEN any_value(s) = 0 THEN NULL ELSE sum(pow(CAST(t AS DOUBLE) / CAST(s AS DOUBLE), 2)) END AS hhi
FROM j GROUP BY account_id
