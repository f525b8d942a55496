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
windows AS (
  SELECT *, lead(price) OVER s AS next_price, row_number() OVER s AS k,
         avg(price) OVER (s ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS short_avg,
         avg(price) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS long_avg
  FROM clean WINDOW s AS (PARTITION BY company_symbol ORDER BY tx_ts, _id)
),
steps AS (
  SELECT *, next_price IS NOT NULL AND k >= 20 AND short_avg - long_avg > 1e-9 * long_avg AS held FROM windows
),
runs AS (SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY company_symbol ORDER BY k), false) AS entry FROM steps)
SELECT company_symbol, count(*) AS ticks, count(*) FILTER (held) AS held_steps, count(*) FILTER (entry) AS entries,
       coalesce(exp(sum(ln(next_price / price)) FILTER (held)), 1.0) AS strategy_growth,
       arg_max(price, k) / arg_min(price, k) AS hold_growth
FROM runs GROUP BY company_symbol
