-- Date and amount bounds and sorted distinct categories per account.
SELECT account_id, min(CAST(timestamp AS DATE)) AS min_date, max(CAST(timestamp AS DATE)) AS max_date,
       min(amount) AS min_amount, max(amount) AS max_amount,
       coalesce(list_sort(list_distinct(list(category))), []) AS categories
FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id
