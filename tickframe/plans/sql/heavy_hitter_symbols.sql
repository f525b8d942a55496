WITH c AS (SELECT company_symbol, count(*) AS est_count FROM ticks GROUP BY company_symbol)
SELECT company_symbol, est_count FROM c
WHERE company_symbol IS NOT NULL AND est_count >= 0.01 * (SELECT count(*) FROM ticks)
