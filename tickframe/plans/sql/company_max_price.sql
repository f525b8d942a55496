WITH m AS (SELECT company_name AS _id, max(price) AS maxprice FROM ticks GROUP BY company_name)
SELECT _id, maxprice, row_number() OVER (ORDER BY maxprice DESC NULLS LAST, _id ASC NULLS LAST) AS position FROM m
