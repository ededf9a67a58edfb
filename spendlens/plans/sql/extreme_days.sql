-- Highest and lowest daily totals per account; earliest date wins ties.
WITH d AS (SELECT account_id, CAST(timestamp AS DATE) AS date, sum(amount) AS t FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT account_id, arg_min(date, (-t, date)) AS highest_day, CAST(max(t) AS DECIMAL(25,2)) AS highest_amount,
       arg_min(date, (t, date)) AS lowest_day, CAST(min(t) AS DECIMAL(25,2)) AS lowest_amount
FROM d GROUP BY account_id
