WITH top AS (
  SELECT company_symbol FROM ticks WHERE company_symbol IS NOT NULL
  GROUP BY company_symbol ORDER BY count(*) DESC, company_symbol LIMIT 1
)
SELECT t._id, t.company_symbol, t.company_name, t.price, t.tx_time
FROM ticks t JOIN top ON t.company_symbol = top.company_symbol
