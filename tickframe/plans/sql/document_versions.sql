WITH events AS (SELECT DISTINCT * FROM tick_changes),
ends AS (
  SELECT *, lead(cluster_time) OVER (PARTITION BY document_key ORDER BY event_seq) AS valid_to FROM events
)
SELECT event_seq, document_key AS _id, fullDocument.company_symbol AS company_symbol, fullDocument.company_name AS company_name,
       fullDocument.price AS price, fullDocument.tx_time AS tx_time, cluster_time AS valid_from, valid_to
FROM ends WHERE operationType <> 'delete'
