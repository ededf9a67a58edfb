-- Landing rows typed to the warehouse shape; absent columns defaulted, nothing dropped.
SELECT tx_id, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END AS timestamp, TRY_CAST(trim(replace(replace(amount, '$', ''), ',', '')) AS DECIMAL(15,2)) AS amount, currency, merchant, mcc, account_id, city, state, channel,
       category, subcategory, false AS is_recurring, TRY_CAST(trim(replace(replace(amount, '$', ''), ',', '')) AS DECIMAL(15,2)) AS normalized_amount
FROM raw_transactions
