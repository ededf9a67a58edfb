-- Negated daily totals and absolute category totals per account.
SELECT account_id, 'daily' AS kind, strftime(CAST(timestamp AS DATE), '%Y-%m-%d') AS label,
       CAST(-sum(amount) AS DECIMAL(25,2)) AS value
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id, label
UNION ALL
SELECT account_id, 'category', category, CAST(abs(sum(amount)) AS DECIMAL(25,2))
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL GROUP BY account_id, category
