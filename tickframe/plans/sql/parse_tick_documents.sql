WITH v AS (
  SELECT line_no, doc, CASE WHEN json_valid(doc) THEN doc END AS j FROM tick_docs
),
docs AS (
  SELECT line_no,
         CASE WHEN trim(doc) = '' OR j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' ELSE 'ok' END AS status,
         j
  FROM v
),
parsed_docs AS (
  SELECT line_no, status,
         CASE WHEN status = 'ok' THEN
           CASE json_type(j, '$._id') WHEN 'OBJECT' THEN json_extract_string(j, '$._id."$oid"')
                                      WHEN 'NULL' THEN NULL
                                      ELSE j->>'$._id' END END AS _id,
         CASE WHEN status = 'ok' THEN j->>'$.company_symbol' END AS company_symbol,
         CASE WHEN status = 'ok' THEN j->>'$.company_name' END AS company_name,
         CASE WHEN status = 'ok' THEN
           CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER') THEN CAST(j->>'$.price' AS DOUBLE)
                WHEN json_type(j, '$.price') = 'VARCHAR'
                     AND regexp_full_match(trim(j->>'$.price'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  THEN CAST(trim(j->>'$.price') AS DOUBLE) END END AS price,
         CASE WHEN status = 'ok' THEN
           CASE json_type(j, '$.tx_time') WHEN 'OBJECT' THEN json_extract_string(j, '$.tx_time."$date"')
                                          WHEN 'NULL' THEN NULL
                                          ELSE j->>'$.tx_time' END END AS tx_time
  FROM docs
)
SELECT line_no, status, _id, company_symbol, company_name, price, tx_time FROM parsed_docs
