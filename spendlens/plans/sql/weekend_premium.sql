-- Weekend and weekday means and the premium per account.
WITH s AS (
  SELECT account_id,
         CAST(sum(amount) FILTER (WHERE isodow(timestamp) >= 6) AS DOUBLE) / count(*) FILTER (WHERE isodow(timestamp) >= 6) AS we,
         CAST(sum(amount) FILTER (WHERE isodow(timestamp) < 6) AS DOUBLE) / count(*) FILTER (WHERE isodow(timestamp) < 6) AS wd,
         count(*) FILTER (WHERE isodow(timestamp) >= 6) AS nwe, count(*) FILTER (WHERE isodow(timestamp) < 6) AS nwd
  FROM ledger WHERE timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY account_id)
SELECT account_id, CASE WHEN nwe = 0 OR nwd = 0 THEN 0.0 ELSE we END AS weekend_avg,
       CASE WHEN nwe = 0 OR nwd = 0 THEN 0.0 ELSE wd END AS weekday_avg,
       CASE WHEN nwe = 0 OR nwd = 0 THEN 0.0 WHEN wd = 0 THEN NULL ELSE 100.0 * (we - wd) / wd END AS weekend_premium
FROM s
