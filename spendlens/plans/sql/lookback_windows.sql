-- Scaled gap-filled daily totals with the 30 preceding values.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
b AS (SELECT account_id, min(date) AS f, max(date) AS l FROM d GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
s AS (SELECT g.account_id, g.date, coalesce(d.t, 0) AS v
      FROM g LEFT JOIN d ON g.account_id IS NOT DISTINCT FROM d.account_id AND g.date = d.date),
m AS (SELECT *, min(v) OVER (PARTITION BY account_id) AS lo, max(v) OVER (PARTITION BY account_id) AS hi FROM s),
x AS (SELECT account_id, date, CASE WHEN hi = lo THEN 0.0 ELSE CAST(v - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) END AS sc FROM m),
w AS (SELECT account_id, date, list(sc) OVER (PARTITION BY account_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS "window", sc AS target FROM x)
SELECT account_id, date, "window", target FROM w WHERE len("window") = 30
