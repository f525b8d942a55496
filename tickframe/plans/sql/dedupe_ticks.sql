SELECT DISTINCT _id, company_symbol, company_name, price, tx_time FROM ticks
