-- Per sender, exact and normalised matches of landing merchant text against the directory.
WITH n AS (SELECT DISTINCT merchant_name AS exact FROM merchants),
k AS (SELECT DISTINCT lower(trim(regexp_replace(merchant_name, '\s*#[0-9]+\s*$', ''))) AS key FROM merchants),
r AS (SELECT regexp_extract(landing_file, '^incoming/([^/]+)/', 1) AS sender, merchant,
             lower(trim(regexp_replace(merchant, '\s*#[0-9]+\s*$', ''))) AS mkey
      FROM raw_transactions WHERE merchant IS NOT NULL)
SELECT sender, count(*) AS rows_with_merchant, count(n.exact) / count(*) AS exact_match_rate,
       count(k.key) / count(*) AS normalized_match_rate
FROM r LEFT JOIN n ON r.merchant = n.exact LEFT JOIN k ON r.mkey = k.key
GROUP BY sender
