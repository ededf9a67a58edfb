-- Per account and day, features of the days before it, each window read from the transactions themselves.
WITH r AS (SELECT account_id, CAST(timestamp AS DATE) AS d, amount, merchant FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
g AS (SELECT account_id, CAST(unnest(generate_series(min(d) + 1, max(d) + 1, INTERVAL 1 DAY)) AS DATE) AS date FROM r GROUP BY account_id)
SELECT g.account_id, g.date,
       CAST(coalesce(sum(amount) FILTER (WHERE d >= g.date - 7), 0) AS DECIMAL(25,2)) AS spend_7d,
       CAST(coalesce(sum(amount) FILTER (WHERE d >= g.date - 30), 0) AS DECIMAL(25,2)) AS spend_30d,
       CAST(coalesce(sum(amount) FILTER (WHERE d >= g.date - 90), 0) AS DECIMAL(25,2)) AS spend_90d,
       count(*) FILTER (WHERE d >= g.date - 30) AS tx_count_30d,
       count(DISTINCT merchant) FILTER (WHERE d >= g.date - 30) AS merchants_30d,
       max(amount) FILTER (WHERE d >= g.date - 90) AS max_amount_90d,
       CAST(g.date - max(d) AS INT) AS days_since_last
FROM g JOIN r ON g.account_id IS NOT DISTINCT FROM r.account_id AND r.d < g.date
GROUP BY g.account_id, g.date
