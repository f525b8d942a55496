WITH u AS (SELECT DISTINCT * FROM tick_changes)
SELECT event_seq, fullDocument._id AS _id, fullDocument.company_symbol AS company_symbol,
       fullDocument.company_name AS company_name, fullDocument.price AS price, fullDocument.tx_time AS tx_time
FROM u WHERE operationType = 'insert'
