WITH RECURSIVE m AS (
  SELECT pm.security_id, pm.step, pm.ppm, s.open_cents FROM price_moves pm JOIN securities s USING (security_id)
),
p(security_id, step, cents) AS (
  SELECT DISTINCT security_id, CAST(0 AS BIGINT), open_cents FROM m
  UNION ALL
  SELECT m.security_id, m.step, (p.cents * (1000000 + m.ppm) + 500000) // 1000000
  FROM p JOIN m ON m.security_id = p.security_id AND m.step = p.step + 1
)
SELECT security_id, step, cents FROM p WHERE step > 0
