WITH paid AS (
  SELECT amount, duration_minutes, gateway_hash,
         date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-03-30') AS age,
         hour(timezone('UTC', created_at)) AS hr
  FROM payments
  WHERE upper(status) = 'PAID' AND created_at <= TIMESTAMPTZ '2025-03-30 18:00:00+00'
    AND created_at >= TIMESTAMPTZ '2025-01-29 00:00:00+00'
)
SELECT gateway_hash,
       CAST(coalesce(sum(amount) FILTER (WHERE age = 0), 0) AS DECIMAL(28,2)) AS daily,
       CAST(coalesce(sum(amount) FILTER (WHERE age = 1), 0) AS DECIMAL(28,2)) AS prev_daily,
       CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 0 AND 7), 0) AS DECIMAL(28,2)) AS weekly,
       CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 8 AND 14), 0) AS DECIMAL(28,2)) AS prev_weekly,
       CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 0 AND 30), 0) AS DECIMAL(28,2)) AS monthly,
       CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS prev_monthly
FROM paid GROUP BY gateway_hash
