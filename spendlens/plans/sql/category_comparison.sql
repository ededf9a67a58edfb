-- This month to date against last month, per account and category, as of 2024-09-15.
WITH r AS (SELECT *, timestamp >= TIMESTAMP '2024-09-01' AND timestamp < TIMESTAMP '2024-09-16' AS this_p,
                  timestamp >= TIMESTAMP '2024-08-01' AND timestamp < TIMESTAMP '2024-09-01' AS last_p
           FROM ledger WHERE amount IS NOT NULL AND category IS NOT NULL),
g AS (SELECT account_id, category,
             coalesce(sum(amount) FILTER (WHERE this_p), 0) AS tt, count(*) FILTER (WHERE this_p) AS tc,
             coalesce(sum(amount) FILTER (WHERE last_p), 0) AS lt, count(*) FILTER (WHERE last_p) AS lc
      FROM r WHERE this_p OR last_p GROUP BY account_id, category)
SELECT account_id, category, CAST(tt AS DECIMAL(25,2)) AS this_total, tc AS this_count,
       CASE WHEN tc = 0 THEN 0.0 ELSE CAST(round(CAST(CAST(tt AS DECIMAL(38,10)) / tc AS DECIMAL(38,10)), 2) AS DOUBLE) END AS this_avg,
       CAST(lt AS DECIMAL(25,2)) AS last_total, lc AS last_count,
       CASE WHEN lc = 0 THEN 0.0 ELSE CAST(round(CAST(CAST(lt AS DECIMAL(38,10)) / lc AS DECIMAL(38,10)), 2) AS DOUBLE) END AS last_avg,
       CASE WHEN lc = 0 OR lt = 0 THEN NULL ELSE 100.0 * CAST(tt - lt AS DOUBLE) / CAST(lt AS DOUBLE) END AS amount_change_pct,
       CASE WHEN lc = 0 THEN NULL ELSE 100.0 * (tc - lc) / lc END AS count_change_pct,
       lc = 0 AS is_new
FROM g
