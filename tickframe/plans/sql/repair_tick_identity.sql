WITH docs AS (SELECT DISTINCT * FROM ticks),
symbols AS (
  SELECT upper(trim(company_symbol, ' ')) AS key, count(*) AS n, min(security_id) AS security_id
  FROM securities WHERE trim(company_symbol, ' ') <> '' GROUP BY 1
),
names AS (
  SELECT upper(trim(company_name, ' ')) AS key, count(*) AS n, min(security_id) AS security_id
  FROM securities WHERE trim(company_name, ' ') <> '' GROUP BY 1
),
matched AS (
  SELECT d.*, CASE WHEN s.n = 1 THEN s.security_id WHEN s.n IS NULL AND c.n = 1 THEN c.security_id END AS security_id
  FROM docs d
  LEFT JOIN symbols s ON s.key = upper(trim(d.company_symbol, ' '))
  LEFT JOIN names c ON c.key = upper(trim(d.company_name, ' '))
)
SELECT m._id, m.security_id,
       CASE WHEN m.security_id IS NULL THEN m.company_symbol ELSE x.company_symbol END AS company_symbol,
       CASE WHEN m.security_id IS NULL THEN m.company_name ELSE x.company_name END AS company_name,
       m.price, m.tx_time,
       CASE WHEN m.security_id IS NULL THEN 'unresolved'
            WHEN m.company_symbol IS NOT DISTINCT FROM x.company_symbol AND m.company_name IS NOT DISTINCT FROM x.company_name
            THEN 'unchanged' ELSE 'repaired' END AS status
FROM matched m LEFT JOIN securities x ON x.security_id = m.security_id
