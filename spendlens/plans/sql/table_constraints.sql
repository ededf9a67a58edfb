-- Key uniqueness, key presence and length limits of the landing rows.
WITH d AS (SELECT tx_id, count(*) AS n FROM raw_transactions WHERE tx_id IS NOT NULL GROUP BY tx_id)
SELECT 'unique' AS constraint_type, 'tx_id' AS column_name, CAST(NULL AS INTEGER) AS max_length,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations FROM d
UNION ALL SELECT 'not_null', 'tx_id', NULL, count(*) FILTER (WHERE tx_id IS NULL) FROM raw_transactions
UNION ALL SELECT 'max_length', 'tx_id', 50, count(*) FILTER (WHERE length(tx_id) > 50) FROM raw_transactions
UNION ALL SELECT 'max_length', 'currency', 3, count(*) FILTER (WHERE length(currency) > 3) FROM raw_transactions
UNION ALL SELECT 'max_length', 'merchant', 255, count(*) FILTER (WHERE length(merchant) > 255) FROM raw_transactions
UNION ALL SELECT 'max_length', 'mcc', 4, count(*) FILTER (WHERE length(mcc) > 4) FROM raw_transactions
UNION ALL SELECT 'max_length', 'account_id', 50, count(*) FILTER (WHERE length(account_id) > 50) FROM raw_transactions
UNION ALL SELECT 'max_length', 'city', 100, count(*) FILTER (WHERE length(city) > 100) FROM raw_transactions
UNION ALL SELECT 'max_length', 'state', 2, count(*) FILTER (WHERE length(state) > 2) FROM raw_transactions
UNION ALL SELECT 'max_length', 'channel', 20, count(*) FILTER (WHERE length(channel) > 20) FROM raw_transactions
UNION ALL SELECT 'max_length', 'category', 50, count(*) FILTER (WHERE length(category) > 50) FROM raw_transactions
UNION ALL SELECT 'max_length', 'subcategory', 50, count(*) FILTER (WHERE length(subcategory) > 50) FROM raw_transactions
