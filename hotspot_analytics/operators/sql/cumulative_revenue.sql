WITH paid AS (
  SELECT amount, duration_minutes, gateway_hash,
         date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-03-30') AS age,
         hour(timezone('UTC', created_at)) AS hr
  FROM payments
  WHERE upper(status) = 'PAID' AND created_at <= TIMESTAMPTZ '2025-03-30 18:00:00+00'
    AND created_at >= TIMESTAMPTZ '2025-01-29 00:00:00+00'
),
byage AS (SELECT age, sum(amount) AS amt FROM paid GROUP BY age),
byhour AS (SELECT age, hr, sum(amount) AS amt FROM paid WHERE age IN (0, 1) GROUP BY age, hr),
series AS (
  SELECT 'daily' AS period, printf('%02d:00', h.generate_series) AS time,
         coalesce(c.amt, 0) AS cur, coalesce(p.amt, 0) AS prev
  FROM generate_series(0, 23) h
  LEFT JOIN byhour c ON c.hr = h.generate_series AND c.age = 0
  LEFT JOIN byhour p ON p.hr = h.generate_series AND p.age = 1
  UNION ALL
  SELECT 'weekly', strftime(DATE '2025-03-30' - CAST(k.generate_series AS INTEGER), '%Y-%m-%d'),
         coalesce(c.amt, 0), coalesce(p.amt, 0)
  FROM generate_series(0, 6) k LEFT JOIN byage c ON c.age = k.generate_series LEFT JOIN byage p ON p.age = k.generate_series + 7
  UNION ALL
  SELECT 'monthly', strftime(DATE '2025-03-30' - CAST(k.generate_series AS INTEGER), '%Y-%m-%d'),
         coalesce(c.amt, 0), coalesce(p.amt, 0)
  FROM generate_series(0, 29) k LEFT JOIN byage c ON c.age = k.generate_series LEFT JOIN byage p ON p.age = k.generate_series + 30
)
SELECT period, time,
       CAST(sum(cur) OVER (PARTITION BY period ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS total,
       CAST(sum(prev) OVER (PARTITION BY period ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS prev_total
FROM series
