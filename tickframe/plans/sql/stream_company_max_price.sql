SELECT fullDocument.company_name AS _id, max(fullDocument.price) AS maxprice
FROM tick_changes WHERE operationType = 'insert' GROUP BY 1
