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
hours AS (SELECT DISTINCT date_trunc('hour', tx_ts) AS hour FROM clean),
closes AS (SELECT company_symbol, date_trunc('hour', tx_ts) AS hour, arg_max(price, (tx_ts, _id)) AS price FROM clean GROUP BY ALL),
firsts AS (SELECT company_symbol, min(hour) AS since FROM closes GROUP BY ALL),
pairs AS (SELECT f.company_symbol, h.hour FROM hours h JOIN firsts f ON h.hour >= f.since),
filled AS (
  SELECT p.company_symbol, p.hour, c.price
  FROM pairs p ASOF JOIN closes c ON c.company_symbol = p.company_symbol AND c.hour <= p.hour
),
moves AS (
  SELECT company_symbol, hour, price / lag(price) OVER (PARTITION BY company_symbol ORDER BY hour) - 1 AS ret FROM filled
),
market AS (SELECT hour, avg(ret) AS market FROM moves WHERE ret IS NOT NULL GROUP BY hour)
SELECT company_symbol, count(*) AS hours,
       CASE WHEN var_pop(market) >= 1e-18 THEN covar_pop(ret, market) / var_pop(market) END AS beta,
       CASE WHEN var_pop(market) >= 1e-18 AND var_pop(ret) >= 1e-18
            THEN covar_pop(ret, market) / sqrt(var_pop(ret)) / sqrt(var_pop(market)) END AS correlation
FROM moves JOIN market USING (hour) WHERE ret IS NOT NULL GROUP BY company_symbol
