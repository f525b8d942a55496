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
),
allrows AS (SELECT _id, company_symbol, company_name, price, tx_time FROM ticks
            UNION ALL
            SELECT _id, company_symbol, company_name, price, tx_time FROM parsed_docs WHERE status = 'ok' AND _id IS NOT NULL),
p AS (SELECT *, CASE WHEN regexp_full_match(tx_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              AND CAST(substr(tx_time, 12, 2) AS INTEGER) <= 23
              AND CAST(substr(tx_time, 15, 2) AS INTEGER) <= 59
              AND CAST(substr(tx_time, 18, 2) AS INTEGER) <= 59
         THEN try_strptime(substr(tx_time, 1, 10) || ' ' || substr(tx_time, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(rpad(left(regexp_extract(tx_time, '^.{19}\.(\d+)', 1), 6), 6, '0') AS BIGINT))
              - CASE WHEN regexp_matches(tx_time, '[+-]\d{2}:\d{2}$')
                     THEN (CASE WHEN substr(tx_time, length(tx_time) - 5, 1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr(tx_time, length(tx_time) - 4, 2) AS INTEGER) * 60
                             + CAST(substr(tx_time, length(tx_time) - 1, 2) AS INTEGER))
                          * INTERVAL 1 MINUTE
                     ELSE INTERVAL 0 MINUTE END
    END AS tx_ts FROM allrows)
SELECT _id, company_symbol, company_name, price, tx_ts AS tx_time,
       avg(price) OVER (PARTITION BY company_symbol ORDER BY tx_ts ASC NULLS FIRST, _id, price ASC NULLS FIRST, company_name ASC NULLS FIRST
                        ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS movingAverage
FROM p
