-- 50 equal-width bins of amount per account, computed in integer cents.
WITH r AS (SELECT account_id, amount FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT account_id, min(amount) AS lo, max(amount) AS hi FROM r GROUP BY account_id),
x AS (SELECT r.account_id,
             CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(CAST(50 * CAST((r.amount - b.lo) * 100 AS BIGINT) // CAST((b.hi - b.lo) * 100 AS BIGINT) AS INTEGER), 49) END AS bin
      FROM r JOIN b ON r.account_id IS NOT DISTINCT FROM b.account_id),
c AS (SELECT account_id, bin, count(*) AS n FROM x GROUP BY ALL),
g AS (SELECT b.account_id, b.lo, b.hi, CAST(i AS INTEGER) AS bin FROM b, range(50) t(i))
SELECT g.account_id, g.bin,
       CAST(g.lo + g.bin * CAST(g.hi - g.lo AS DECIMAL(38,6)) / 50 AS DOUBLE) AS bin_start,
       CAST(g.lo + (g.bin + 1) * CAST(g.hi - g.lo AS DECIMAL(38,6)) / 50 AS DOUBLE) AS bin_end,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.account_id IS NOT DISTINCT FROM c.account_id AND g.bin = c.bin
