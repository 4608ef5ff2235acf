WITH paid AS (
  SELECT amount, duration_minutes, gateway_hash,
         date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-03-30') AS age,
         hour(timezone('UTC', created_at)) AS hr
  FROM payments
  WHERE upper(status) = 'PAID' AND created_at <= TIMESTAMPTZ '2025-03-30 18:00:00+00'
    AND created_at >= TIMESTAMPTZ '2025-01-29 00:00:00+00'
)
SELECT printf('%02d:00', h.generate_series) AS time,
       CAST(coalesce(sum(duration_minutes) FILTER (WHERE age = 0), 0) AS BIGINT) AS total_mins
FROM generate_series(0, 23) h LEFT JOIN paid ON paid.hr = h.generate_series AND paid.age = 0
GROUP BY h.generate_series
