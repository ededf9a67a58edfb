-- Landing-file quality per sender and landing date.
WITH c AS (SELECT tx_id, timestamp, amount, currency, merchant, mcc, account_id, city, state, channel, category,
                  subcategory, description, landing_file, landed_at, count(*) AS copies
           FROM raw_transactions GROUP BY ALL),
p AS (SELECT *, TRY_CAST(trim(replace(replace(amount, '$', ''), ',', '')) AS DECIMAL(15,2)) AS amt,
             CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
                  THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END AS ts,
             regexp_extract(landing_file, '^incoming/([^/]+)/', 1) AS sender, CAST(landed_at AS DATE) AS landing_date
      FROM c),
j AS (SELECT p.*, l.tx_id AS lid, l.amount AS lamt FROM p LEFT JOIN ledger l ON p.tx_id = l.tx_id)
SELECT sender, landing_date, sum(copies) AS rows,
       sum(CASE WHEN amt IS NULL THEN copies ELSE 0 END) AS unusable_amount,
       sum(CASE WHEN ts IS NULL THEN copies ELSE 0 END) AS unusable_time,
       sum(CASE WHEN tx_id IS NULL THEN copies ELSE 0 END) AS missing_tx_id,
       sum(copies - 1) AS repeated_in_file,
       sum(CASE WHEN lid IS NOT NULL THEN copies ELSE 0 END) AS ledger_resends,
       sum(CASE WHEN lid IS NOT NULL AND amt IS NOT NULL AND amt <> lamt THEN copies ELSE 0 END) AS corrected_amounts,
       sum(CASE WHEN ts < landed_at - INTERVAL 3 DAY THEN copies ELSE 0 END) AS late_rows,
       sum(CASE WHEN ts > landed_at THEN copies ELSE 0 END) AS future_rows
FROM j GROUP BY sender, landing_date
