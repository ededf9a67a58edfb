-- Landing rows that break a transaction rule, with the names of all broken rules.
WITH p AS (
  SELECT *, TRY_CAST(trim(replace(replace(amount, '$', ''), ',', '')) AS DECIMAL(15,2)) AS amt,
         CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
              THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END AS ts
  FROM raw_transactions)
SELECT tx_id, timestamp, amount, currency, mcc, account_id, landing_file, landed_at, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN tx_id IS NULL THEN 'missing_tx_id' END,
      CASE WHEN ts IS NULL THEN 'bad_timestamp' END,
      CASE WHEN amt IS NULL THEN 'bad_amount' END,
      CASE WHEN amt NOT BETWEEN -1000000 AND 1000000 THEN 'amount_range' END,
      CASE WHEN currency NOT IN ('USD', 'EUR', 'GBP') THEN 'unknown_currency' END,
      CASE WHEN NOT regexp_full_match(mcc, '[0-9]{4}') THEN 'bad_mcc' END], lambda x: x IS NOT NULL) AS reasons
  FROM p)
WHERE len(reasons) > 0
