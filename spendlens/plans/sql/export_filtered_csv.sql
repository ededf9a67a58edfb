-- Three-line summary of ledger rows dated 2024-01-01 to 2024-06-30 with amounts 0 to 1000.
WITH r AS (SELECT * FROM ledger WHERE timestamp >= TIMESTAMP '2024-01-01' AND timestamp < TIMESTAMP '2024-07-01'
                                  AND amount BETWEEN 0 AND 1000),
s AS (SELECT sum(amount) AS t, count(*) AS n FROM r)
SELECT 'Total Spending' AS metric, '$' || format('{:,.2f}', CAST(t AS DOUBLE)) AS value FROM s
UNION ALL SELECT 'Total Transactions', format('{:,}', n) FROM s
UNION ALL SELECT 'Average Transaction', '$' || CAST(round(CAST(CAST(t AS DECIMAL(38,10)) / n AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) FROM s
