-- The six transaction rules and the suite result.
WITH c AS (
  SELECT count(*) FILTER (WHERE tx_id IS NULL) AS a, count(*) FILTER (WHERE timestamp IS NULL) AS b,
         count(*) FILTER (WHERE amount IS NULL) AS c,
         count(*) FILTER (WHERE amount IS NOT NULL AND NOT amount BETWEEN -1000000 AND 1000000) AS d,
         count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP')) AS e,
         count(*) FILTER (WHERE mcc IS NOT NULL AND NOT regexp_full_match(mcc, '[0-9]{4}')) AS f
  FROM ledger),
r AS (
  SELECT 'not_null' AS rule, 'tx_id' AS column_name, a AS unexpected_count FROM c
  UNION ALL SELECT 'not_null', 'timestamp', b FROM c
  UNION ALL SELECT 'not_null', 'amount', c FROM c
  UNION ALL SELECT 'between', 'amount', d FROM c
  UNION ALL SELECT 'in_set', 'currency', e FROM c
  UNION ALL SELECT 'matches', 'mcc', f FROM c)
SELECT rule, column_name, unexpected_count, unexpected_count = 0 AS success FROM r
UNION ALL
SELECT 'suite', NULL, count(*) FILTER (WHERE unexpected_count > 0), bool_and(unexpected_count = 0) FROM r
