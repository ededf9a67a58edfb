-- Count, sum, mean, max and min per account and merchant-code category.
WITH t AS (
  SELECT account_id, amount,
         CASE WHEN regexp_full_match(trim(mcc), '[+-]?[0-9]+') THEN TRY_CAST(trim(mcc) AS BIGINT) END AS code
  FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL),
c AS (
  SELECT account_id, amount,
         CASE WHEN code IN (5912, 5411) THEN 'grocery' WHEN code = 4121 THEN 'transport'
              WHEN code = 5812 THEN 'restaurant' ELSE 'other' END AS code_category
  FROM t)
SELECT account_id, code_category AS category,
       count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_spent,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount, max(amount) AS max_amount, min(amount) AS min_amount
FROM c GROUP BY account_id, code_category
