WITH texts AS (
  SELECT DISTINCT merchant, lower(trim(merchant)) AS plain FROM ledger WHERE merchant IS NOT NULL
), names AS (
  SELECT merchant_id, merchant_name, lower(trim(merchant_name)) AS name FROM merchants WHERE trim(merchant_name) <> ''
), found AS (
  SELECT merchant, merchant_id, merchant_name
  FROM texts JOIN names ON plain = name OR starts_with(plain, name || ' ')
  QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY length(name) DESC, merchant_id, merchant_name) = 1
)
SELECT tx_id, merchant, merchant_id, merchant_name FROM ledger LEFT JOIN found USING (merchant)
