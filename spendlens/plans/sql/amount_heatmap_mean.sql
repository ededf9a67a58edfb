-- Mean per weekday (Monday 0) and hour, all 168 cells per account.
WITH acc AS (SELECT DISTINCT account_id FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
grid AS (SELECT account_id, w AS weekday, h AS hour FROM acc, range(7) t(w), range(24) u(h)),
cells AS (SELECT account_id, isodow(timestamp) - 1 AS weekday, hour(timestamp) AS hour,
                 CAST(sum(amount) AS DOUBLE) / count(*) AS m
          FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT g.account_id, CAST(g.weekday AS INTEGER) AS weekday, CAST(g.hour AS INTEGER) AS hour,
       coalesce(c.m, 0.0) AS avg_amount
FROM grid g LEFT JOIN cells c ON g.account_id IS NOT DISTINCT FROM c.account_id AND g.weekday = c.weekday AND g.hour = c.hour
