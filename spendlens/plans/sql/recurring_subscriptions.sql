-- Repeated same-merchant same-amount charges per account with at least three recurring charges.
WITH r AS (SELECT tx_id, account_id, amount, timestamp,
                  regexp_replace(lower(merchant), '[^a-z0-9 ]', '', 'g') AS normalized_merchant
           FROM ledger WHERE timestamp IS NOT NULL AND amount > 0 AND merchant IS NOT NULL),
c AS (SELECT *, count(*) OVER (PARTITION BY account_id, normalized_merchant, amount ORDER BY timestamp
                               RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 30 DAY FOLLOWING) AS n
      FROM r),
k AS (SELECT * FROM c WHERE n >= 2),
g AS (SELECT *, date_diff('day', CAST(lag(timestamp) OVER (PARTITION BY account_id, normalized_merchant, amount
                                                           ORDER BY timestamp, tx_id) AS DATE), CAST(timestamp AS DATE)) AS gap
      FROM k),
s AS (SELECT account_id, normalized_merchant, amount, count(*) AS charges, min(timestamp) AS first_charge,
             max(timestamp) AS last_charge, quantile_cont(gap, 0.5) AS median_gap_days
      FROM g GROUP BY account_id, normalized_merchant, amount)
SELECT account_id, normalized_merchant, amount, charges, first_charge, last_charge, median_gap_days,
       CASE WHEN median_gap_days BETWEEN 6 AND 8 THEN 'weekly' WHEN median_gap_days BETWEEN 25 AND 35 THEN 'monthly'
            WHEN median_gap_days BETWEEN 85 AND 95 THEN 'quarterly' ELSE 'irregular' END AS cadence,
       CAST(CAST(last_charge AS DATE) + CAST(round(median_gap_days) AS INTEGER) AS DATE) AS next_expected_date
FROM s WHERE charges >= 3
