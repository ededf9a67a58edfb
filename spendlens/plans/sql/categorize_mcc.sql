-- Coarse category from the merchant category code.
WITH t AS (SELECT tx_id, mcc, CASE WHEN regexp_full_match(trim(mcc), '[+-]?[0-9]+') THEN TRY_CAST(trim(mcc) AS BIGINT) END AS code FROM ledger)
SELECT tx_id, mcc, CASE WHEN code IN (5912, 5411) THEN 'grocery' WHEN code = 4121 THEN 'transport'
                        WHEN code = 5812 THEN 'restaurant' ELSE 'other' END AS mcc_category
FROM t
