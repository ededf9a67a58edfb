-- Distance between the distributions of the ledger and of newly landed transactions.
WITH p AS (
  SELECT *, TRY_CAST(trim(replace(replace(amount, '$', ''), ',', '')) AS DECIMAL(15,2)) AS amt,
         CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
              THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END AS ts
  FROM raw_transactions),
n AS (SELECT tx_id, ts AS timestamp, amt AS amount, category FROM p
      WHERE tx_id IS NOT NULL AND ts IS NOT NULL AND amt IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, landed_at DESC, landing_file, amt, category NULLS LAST) = 1),
r AS (SELECT 1 AS o, 0 AS w, timestamp, amount, category FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
      UNION ALL SELECT 0, 1, timestamp, amount, category FROM n WHERE tx_id NOT IN (SELECT tx_id FROM ledger)),
c AS (SELECT sum(o) AS baseline_rows, sum(w) AS new_rows FROM r),
a AS (SELECT sum(sum(o)) OVER (ORDER BY amount) AS o, sum(sum(w)) OVER (ORDER BY amount) AS w FROM r GROUP BY amount),
v AS (SELECT feature, value, sum(o) AS o, sum(w) AS w FROM (
        SELECT o, w, unnest(['hour', 'weekday', 'category']) AS feature,
               unnest([CAST(hour(timestamp) AS VARCHAR), CAST(dayofweek(timestamp) AS VARCHAR), category]) AS value FROM r) GROUP BY ALL)
SELECT f.feature, f.drift, CAST(baseline_rows AS BIGINT) AS baseline_rows, CAST(new_rows AS BIGINT) AS new_rows
FROM c, (SELECT 'amount' AS feature, max(abs(a.o / c.baseline_rows - a.w / c.new_rows)) AS drift FROM a, c
         UNION ALL SELECT feature, sum(abs(v.o / c.baseline_rows - v.w / c.new_rows)) / 2 FROM v, c GROUP BY feature) f
