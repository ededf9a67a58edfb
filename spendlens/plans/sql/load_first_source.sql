-- Exactly the ledger rows, every value unchanged.
SELECT * FROM ledger
