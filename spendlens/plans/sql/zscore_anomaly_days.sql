-- Active dates whose total is more than 2.5 deviations from the account's mean daily total.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
s AS (SELECT account_id, CAST(sum(t) AS DOUBLE) / count(*) AS m, stddev_samp(CAST(t AS DOUBLE)) AS sd FROM d GROUP BY account_id),
z AS (SELECT d.account_id, d.date, CAST(d.t AS DECIMAL(25,2)) AS daily_total, (CAST(d.t AS DOUBLE) - s.m) / s.sd AS z_score
      FROM d JOIN s ON d.account_id IS NOT DISTINCT FROM s.account_id WHERE s.sd IS NOT NULL AND s.sd <> 0)
SELECT * FROM z WHERE abs(z_score) > 2.5
