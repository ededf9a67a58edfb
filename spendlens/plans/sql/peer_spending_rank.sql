WITH persons AS (
  SELECT account_id, min(persona) AS persona FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id
), spent AS (
  SELECT l.account_id, lower(l.category) AS category, p.persona, sum(l.amount) AS spending
  FROM ledger l JOIN persons p USING (account_id)
  WHERE l.amount IS NOT NULL AND l.category IS NOT NULL
  GROUP BY l.account_id, lower(l.category), p.persona
)
SELECT account_id, category, persona, spending, count(*) OVER peers AS peers,
       median(CAST(spending AS DOUBLE)) OVER peers AS peer_median,
       CASE WHEN count(*) OVER peers > 1
            THEN 100.0 * (rank() OVER (PARTITION BY category, persona ORDER BY spending) - 1) / (count(*) OVER peers - 1) END AS percentile
FROM spent
WINDOW peers AS (PARTITION BY category, persona)
