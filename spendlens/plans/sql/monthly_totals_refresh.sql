-- Monthly totals of the merged ledger, marking the account months that the merge touched.
WITH p AS (
  SELECT *, TRY_CAST(trim(replace(replace(amount, '$', ''), ',', '')) AS DECIMAL(15,2)) AS amt,
         CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
              THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END AS ts
  FROM raw_transactions),
b AS (SELECT tx_id, ts AS timestamp, amt AS amount, account_id, category FROM p
      WHERE tx_id IS NOT NULL AND ts IS NOT NULL AND amt IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, landed_at DESC, landing_file, amt, account_id NULLS LAST, category NULLS LAST) = 1),
m AS (SELECT tx_id, timestamp, amount, account_id, category FROM ledger WHERE tx_id NOT IN (SELECT tx_id FROM b) UNION ALL SELECT * FROM b),
touched AS (SELECT account_id, date_trunc('month', timestamp) AS month FROM b
            UNION SELECT account_id, date_trunc('month', timestamp) FROM ledger WHERE tx_id IN (SELECT tx_id FROM b)),
t AS (SELECT account_id, date_trunc('month', timestamp) AS month, category, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
             count(*) AS transaction_count
      FROM m WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT account_id, CAST(month AS DATE) AS month, category, total_amount, transaction_count,
       EXISTS (SELECT 1 FROM touched x WHERE x.account_id IS NOT DISTINCT FROM t.account_id AND x.month = t.month) AS refreshed
FROM t
