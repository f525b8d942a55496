WITH u AS (SELECT DISTINCT * FROM tick_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY document_key ORDER BY event_seq DESC) AS rn FROM u)
SELECT document_key AS _id, fullDocument.company_symbol AS company_symbol, fullDocument.company_name AS company_name,
       fullDocument.price AS price, fullDocument.tx_time AS tx_time, event_seq AS last_seq
FROM r WHERE rn = 1 AND operationType <> 'delete'
