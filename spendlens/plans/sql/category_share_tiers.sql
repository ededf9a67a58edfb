-- Five largest category shares per account with tiers.
WITH s AS (SELECT account_id, category, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
g AS (SELECT account_id, sum(t) AS g FROM s GROUP BY account_id),
p AS (SELECT s.*, 100.0 * CAST(s.t AS DOUBLE) / CAST(g.g AS DOUBLE) AS share_pct
      FROM s JOIN g ON s.account_id IS NOT DISTINCT FROM g.account_id WHERE g.g <> 0),
k AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY share_pct DESC, category ASC) AS rank FROM p)
SELECT account_id, CAST(rank AS INTEGER) AS rank, category, CAST(t AS DECIMAL(25,2)) AS total_amount, share_pct,
       CASE WHEN share_pct > 30 THEN 'red' WHEN share_pct > 20 THEN 'yellow' ELSE 'green' END AS tier
FROM k WHERE rank <= 5
