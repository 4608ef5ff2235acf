WITH paid AS (
  SELECT amount, duration_minutes, gateway_hash,
         date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-03-30') AS age,
         hour(timezone('UTC', created_at)) AS hr
  FROM payments
  WHERE upper(status) = 'PAID' AND created_at <= TIMESTAMPTZ '2025-03-30 18:00:00+00'
    AND created_at >= TIMESTAMPTZ '2025-01-29 00:00:00+00'
),
byage AS (SELECT age, sum(amount) AS amt FROM paid GROUP BY age)
SELECT DATE '2025-03-30' - CAST(k.generate_series AS INTEGER) AS day,
       CAST(coalesce(c.amt, 0) AS DECIMAL(28,2)) AS current_sub,
       CAST(coalesce(p.amt, 0) AS DECIMAL(28,2)) AS prev_sub
FROM generate_series(0, 29) k
LEFT JOIN byage c ON c.age = k.generate_series
LEFT JOIN byage p ON p.age = k.generate_series + 30
