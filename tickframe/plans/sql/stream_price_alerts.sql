WITH inserts AS (
  SELECT DISTINCT event_seq, fullDocument.company_symbol AS company_symbol, fullDocument.price AS price, fullDocument.tx_time AS tx_time
  FROM tick_changes WHERE operationType = 'insert'
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(tx_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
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
      END AS tx_ts
  FROM inserts
),
events AS (
  SELECT event_seq, company_symbol, price, tx_ts FROM parsed
  WHERE company_symbol IS NOT NULL AND tx_ts IS NOT NULL AND price > 0 AND isfinite(price)
),
averaged AS (
  SELECT *, avg(price) OVER (PARTITION BY company_symbol ORDER BY tx_ts, event_seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS average
  FROM events
),
judged AS (SELECT *, average - 43.0 > 43.0e-9 AS high FROM averaged),
steps AS (SELECT *, lag(high) OVER (PARTITION BY company_symbol ORDER BY tx_ts, event_seq) AS was_high FROM judged)
SELECT event_seq, company_symbol, tx_ts, average, CASE WHEN high THEN 'up' ELSE 'down' END AS direction
FROM steps WHERE high <> was_high
