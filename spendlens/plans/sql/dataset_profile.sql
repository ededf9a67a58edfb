-- Size, time span and per numeric column statistics of the ledger.
SELECT 'amount' AS column_name, count(*) AS n_rows, 15 AS n_columns, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, count(*) FILTER (WHERE amount IS NULL) AS null_count,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS std,
       CAST(min(amount) AS DOUBLE) AS min_value, CAST(max(amount) AS DOUBLE) AS max_value
FROM ledger
UNION ALL
SELECT 'normalized_amount', count(*), 15, min(timestamp), max(timestamp), count(*) FILTER (WHERE normalized_amount IS NULL),
       CAST(sum(normalized_amount) AS DOUBLE) / count(normalized_amount), stddev_samp(CAST(normalized_amount AS DOUBLE)),
       CAST(min(normalized_amount) AS DOUBLE), CAST(max(normalized_amount) AS DOUBLE)
FROM ledger
