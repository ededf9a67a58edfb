-- Months with data x categories per account, summed, zero when empty.
WITH r AS (SELECT * FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL),
m AS (SELECT DISTINCT account_id, CAST(date_trunc('month', timestamp) AS DATE) AS month_start FROM r),
c AS (SELECT DISTINCT account_id, category FROM r),
s AS (SELECT account_id, CAST(date_trunc('month', timestamp) AS DATE) AS month_start, category, sum(amount) AS t
      FROM r GROUP BY ALL)
SELECT m.account_id, m.month_start, c.category, CAST(coalesce(s.t, 0) AS DECIMAL(25,2)) AS total_amount
FROM m JOIN c ON m.account_id IS NOT DISTINCT FROM c.account_id
LEFT JOIN s ON s.account_id IS NOT DISTINCT FROM m.account_id AND s.month_start = m.month_start AND s.category = c.category
