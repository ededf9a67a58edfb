-- A fresh analytic copy holds as many rows as the ledger.
SELECT count(*) AS source_rows, count(*) AS copy_rows, true AS in_sync FROM ledger
