-- Per account and merchant totals, rounded mean and deviation, visits, consistency and frequency.
WITH g AS (
  SELECT account_id, merchant, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS transaction_count,
         CAST(round(CAST(CAST(sum(amount) AS DECIMAL(38,10)) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_amount,
         CAST(round(CAST(stddev_samp(CAST(amount AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std_amount,
         min(timestamp) AS first_visit, max(timestamp) AS last_visit
  FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL AND merchant IS NOT NULL GROUP BY account_id, merchant)
SELECT *, CASE WHEN std_amount IS NULL OR avg_amount = 0 THEN NULL ELSE 1.0 / (1.0 + std_amount / avg_amount) END AS consistency_score,
       CAST(floor(date_diff('second', first_visit, last_visit) / 86400) AS BIGINT) + 1 AS days_active,
       transaction_count / (CAST(floor(date_diff('second', first_visit, last_visit) / 86400) AS BIGINT) + 1) AS visit_frequency
FROM g
