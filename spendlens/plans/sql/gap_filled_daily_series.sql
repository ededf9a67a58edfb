-- Every date from first to last active date per account; missing days zero.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
b AS (SELECT account_id, min(date) AS f, max(date) AS l FROM d GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT g.account_id, g.date, CAST(coalesce(d.t, 0) AS DECIMAL(25,2)) AS amount
FROM g LEFT JOIN d ON g.account_id IS NOT DISTINCT FROM d.account_id AND g.date = d.date
