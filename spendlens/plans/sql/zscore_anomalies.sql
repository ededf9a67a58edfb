-- Transactions more than 2.5 sample deviations from the account mean.
WITH r AS (SELECT * FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT account_id, CAST(sum(amount) AS DOUBLE) / count(*) AS m, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM r GROUP BY account_id),
z AS (SELECT r.tx_id, r.account_id, r.timestamp, r.amount, (CAST(r.amount AS DOUBLE) - s.m) / s.sd AS z_score
      FROM r JOIN s ON r.account_id IS NOT DISTINCT FROM s.account_id WHERE s.sd IS NOT NULL AND s.sd <> 0)
SELECT * FROM z WHERE abs(z_score) > 2.5
