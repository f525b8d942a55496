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
  SELECT DISTINCT _id, company_symbol, company_name, price, tx_time, tx_ts
  FROM parsed
  WHERE company_symbol IS NOT NULL AND price IS NOT NULL AND tx_ts IS NOT NULL
),
bars AS (SELECT company_symbol, date_trunc('minute', tx_ts) AS m, arg_max(price, (tx_ts, _id)) AS close FROM clean GROUP BY 1, 2),
r AS (SELECT b.company_symbol, b.m, b.close / p.close - 1 AS ret
      FROM bars b JOIN bars p ON p.company_symbol = b.company_symbol AND p.m = b.m - INTERVAL 1 MINUTE
      WHERE p.close <> 0),
pairs AS (SELECT x.company_symbol AS symbol_a, y.company_symbol AS symbol_b, count(*) AS n,
                 corr(x.ret, y.ret) AS corr, var_pop(x.ret) AS vx, var_pop(y.ret) AS vy
          FROM r x JOIN r y ON x.m = y.m AND x.company_symbol < y.company_symbol GROUP BY 1, 2)
SELECT symbol_a, symbol_b, n, corr FROM pairs WHERE n >= 30 AND vx > 0 AND vy > 0
