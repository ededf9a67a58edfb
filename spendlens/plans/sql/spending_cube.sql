WITH spent AS (
  SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, category, channel, state, amount, account_id
  FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(channel) = 0 THEN 'channel' END, CASE WHEN grouping(state) = 0 THEN 'state' END) AS grouped_by,
       month, category, channel, state, sum(amount) AS total_amount, count(*) AS transaction_count,
       count(DISTINCT account_id) AS active_accounts
FROM spent
GROUP BY CUBE (month, category, channel, state)
