-- One-line summary per account.
WITH r AS (SELECT * FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT account_id, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS total_transactions,
             CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction,
             min(CAST(timestamp AS DATE)) AS first_date, max(CAST(timestamp AS DATE)) AS last_date
      FROM r GROUP BY account_id),
c AS (SELECT account_id, arg_min(category, (-t, category)) AS top_category
      FROM (SELECT account_id, category, sum(amount) AS t FROM r WHERE category IS NOT NULL GROUP BY ALL) GROUP BY account_id),
m AS (SELECT account_id, arg_min(merchant, (-t, merchant)) AS top_merchant
      FROM (SELECT account_id, merchant, sum(amount) AS t FROM r WHERE merchant IS NOT NULL GROUP BY ALL) GROUP BY account_id)
SELECT b.account_id, total_amount, total_transactions, avg_transaction, top_category, top_merchant, first_date, last_date
FROM b LEFT JOIN c ON b.account_id IS NOT DISTINCT FROM c.account_id
LEFT JOIN m ON b.account_id IS NOT DISTINCT FROM m.account_id
