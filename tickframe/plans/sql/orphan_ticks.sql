SELECT DISTINCT _id, company_symbol, company_name, price, tx_time FROM ticks t
WHERE company_symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM securities s WHERE s.company_symbol = t.company_symbol)
