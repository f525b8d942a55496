WITH RECURSIVE r(id, adjective, suffix, k, symbol) AS (
  SELECT security_id, upper(adjective), left(upper(noun), 1) || left(upper(ending), 1), 0, CAST(NULL AS VARCHAR)
  FROM securities
  UNION ALL
  SELECT id, adjective, suffix, k + 1,
         CASE WHEN id = min(id) OVER (PARTITION BY left(adjective, k + 1), suffix)
              THEN left(adjective, k + 1) || suffix END
  FROM r WHERE symbol IS NULL AND k + 1 < length(adjective)
)
SELECT id AS security_id, max(symbol) AS company_symbol FROM r GROUP BY id
