-- Directory category by exact merchant name, smallest id first, default other.
WITH d AS (SELECT merchant_name, arg_min(category, merchant_id) AS c FROM merchants GROUP BY merchant_name)
SELECT l.tx_id, l.merchant, l.category, coalesce(d.c, 'other') AS merchant_category
FROM ledger l LEFT JOIN d ON l.merchant = d.merchant_name
