SELECT company_name AS _id, max(price) AS maxprice FROM ticks GROUP BY company_name
