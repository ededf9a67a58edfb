-- Availability, row count and event-time range per source.
SELECT 'ledger' AS source, true AS available, count(*) AS row_count, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM ledger
UNION ALL
SELECT 'raw_transactions', true, count(*), min(CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END), max(CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END) FROM raw_transactions
