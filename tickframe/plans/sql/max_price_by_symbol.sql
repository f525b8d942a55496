SELECT company_symbol, max(price) AS maxprice FROM ticks GROUP BY company_symbol
