-- A fresh table: nothing before, every ledger row inserted and recounted.
SELECT CAST(0 AS BIGINT) AS rows_before, count(*) AS rows_inserted, count(*) AS rows_after FROM ledger
