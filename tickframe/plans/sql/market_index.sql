WITH parsed AS (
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
  FROM ticks
),
clean AS (
  SELECT DISTINCT _id, company_symbol, price, tx_ts
  FROM parsed
  WHERE company_symbol IS NOT NULL AND price > 0 AND isfinite(price) AND tx_ts IS NOT NULL
),
firsts AS (SELECT company_symbol, min(tx_ts) AS since, arg_min(price, (tx_ts, _id)) AS first_price FROM clean GROUP BY ALL),
latest AS (
  SELECT company_symbol, date_trunc('minute', tx_ts) AS minute, arg_max(price, (tx_ts, _id)) AS price FROM clean GROUP BY ALL
),
minutes AS (SELECT DISTINCT minute AS minute_start FROM latest),
pairs AS (
  SELECT m.minute_start, f.company_symbol, f.first_price
  FROM minutes m JOIN firsts f ON date_trunc('minute', f.since) <= m.minute_start
)
SELECT p.minute_start, count(*) AS symbols, 100 * avg(l.price / p.first_price) AS index_level
FROM pairs p ASOF JOIN latest l ON l.company_symbol = p.company_symbol AND l.minute <= p.minute_start
GROUP BY p.minute_start
