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
traded AS (
  SELECT c.*, q.quantity
  FROM clean c JOIN (SELECT DISTINCT _id, quantity FROM tick_volumes WHERE quantity > 0) q USING (_id)
),
numbered AS (
  SELECT *, coalesce(sum(quantity) OVER (PARTITION BY company_symbol ORDER BY tx_ts, _id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 10000 AS bar_no
  FROM traded
)
SELECT company_symbol, CAST(bar_no AS BIGINT) AS bar_no, min(tx_ts) AS start_time, max(tx_ts) AS end_time,
       arg_min(price, (tx_ts, _id)) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, (tx_ts, _id)) AS close_price, CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS ticks
FROM numbered GROUP BY company_symbol, bar_no
