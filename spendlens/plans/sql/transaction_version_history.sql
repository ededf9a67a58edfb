-- Every version of each transaction with its period of validity.
WITH p AS (
  SELECT *, TRY_CAST(trim(replace(replace(amount, '$', ''), ',', '')) AS DECIMAL(15,2)) AS amt,
         CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
              THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END AS ts
  FROM raw_transactions),
s AS (SELECT tx_id, ts AS timestamp, amt AS amount, account_id, landed_at AS valid_from, 0 AS source FROM p
      UNION ALL SELECT tx_id, timestamp, amount, account_id, created_at, 1 FROM ledger),
one AS (SELECT * FROM s WHERE tx_id IS NOT NULL AND timestamp IS NOT NULL AND amount IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY tx_id, valid_from ORDER BY source, timestamp DESC, amount, account_id NULLS LAST) = 1),
v AS (SELECT *, lag(timestamp) OVER w AS t, lag(amount) OVER w AS a, lag(account_id) OVER w AS c FROM one
      WINDOW w AS (PARTITION BY tx_id ORDER BY valid_from)),
k AS (SELECT * FROM v WHERE t IS NULL OR t <> timestamp OR a <> amount OR c IS DISTINCT FROM account_id)
SELECT tx_id, CAST(row_number() OVER w AS INT) AS version, timestamp, amount, account_id, valid_from, lead(valid_from) OVER w AS valid_to
FROM k WINDOW w AS (PARTITION BY tx_id ORDER BY valid_from)
