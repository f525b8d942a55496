WITH u AS (SELECT DISTINCT * FROM tick_changes),
p AS (SELECT timezone('UTC', cluster_time) AS ct, CASE WHEN regexp_full_match(fullDocument.tx_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              AND CAST(substr(fullDocument.tx_time, 12, 2) AS INTEGER) <= 23
              AND CAST(substr(fullDocument.tx_time, 15, 2) AS INTEGER) <= 59
              AND CAST(substr(fullDocument.tx_time, 18, 2) AS INTEGER) <= 59
         THEN try_strptime(substr(fullDocument.tx_time, 1, 10) || ' ' || substr(fullDocument.tx_time, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(rpad(left(regexp_extract(fullDocument.tx_time, '^.{19}\.(\d+)', 1), 6), 6, '0') AS BIGINT))
              - CASE WHEN regexp_matches(fullDocument.tx_time, '[+-]\d{2}:\d{2}$')
                     THEN (CASE WHEN substr(fullDocument.tx_time, length(fullDocument.tx_time) - 5, 1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr(fullDocument.tx_time, length(fullDocument.tx_time) - 4, 2) AS INTEGER) * 60
                             + CAST(substr(fullDocument.tx_time, length(fullDocument.tx_time) - 1, 2) AS INTEGER))
                          * INTERVAL 1 MINUTE
                     ELSE INTERVAL 0 MINUTE END
    END AS obs
      FROM u WHERE operationType = 'insert'),
l AS (SELECT date_trunc('minute', ct) AS minute_start, epoch_us(ct - obs) / 1e6 AS latency FROM p WHERE obs IS NOT NULL)
SELECT minute_start, count(*) AS events, avg(latency) AS avg_latency, max(latency) AS max_latency FROM l GROUP BY 1
