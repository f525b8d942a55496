WITH p AS (
  SELECT DISTINCT company_name, company_symbol FROM ticks
  WHERE company_symbol IS NOT NULL AND company_name IS NOT NULL
)
SELECT company_name, count(*) AS n_symbols, list_sort(list(company_symbol)) AS symbols
FROM p GROUP BY company_name HAVING count(*) >= 2
