-- Growth per category between each account's last two months with data.
WITH c AS (SELECT account_id, CAST(date_trunc('month', timestamp) AS DATE) AS m, category, sum(amount) AS t
           FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
ms AS (SELECT account_id, list_sort(list_distinct(list(m))) AS ms FROM c GROUP BY account_id),
lt AS (SELECT account_id, ms[-2] AS prev_month, ms[-1] AS last_month FROM ms WHERE len(ms) >= 2),
g AS (SELECT c.account_id, c.category, lt.prev_month, lt.last_month,
             coalesce(sum(t) FILTER (WHERE m = lt.prev_month), 0) AS pt, coalesce(sum(t) FILTER (WHERE m = lt.last_month), 0) AS lt_
      FROM c JOIN lt ON c.account_id IS NOT DISTINCT FROM lt.account_id GROUP BY ALL)
SELECT account_id, category, prev_month, last_month, CAST(pt AS DECIMAL(25,2)) AS prev_total, CAST(lt_ AS DECIMAL(25,2)) AS last_total,
       CASE WHEN pt = 0 THEN NULL ELSE CAST(lt_ - pt AS DOUBLE) / CAST(pt AS DOUBLE) END AS growth, pt = 0 AS is_new
FROM g WHERE NOT (pt = 0 AND lt_ = 0)
