WITH paid AS (
  SELECT amount, duration_minutes, gateway_hash,
         date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-03-30') AS age,
         hour(timezone('UTC', created_at)) AS hr
  FROM payments
  WHERE upper(status) = 'PAID' AND created_at <= TIMESTAMPTZ '2025-03-30 18:00:00+00'
    AND created_at >= TIMESTAMPTZ '2025-01-29 00:00:00+00'
),
periods AS (
  SELECT 'daily' AS period, coalesce(sum(amount) FILTER (WHERE age = 0), 0) AS cur,
         coalesce(sum(amount) FILTER (WHERE age = 1), 0) AS prev FROM paid
  UNION ALL
  SELECT 'weekly', coalesce(sum(amount) FILTER (WHERE age BETWEEN 0 AND 7), 0),
         coalesce(sum(amount) FILTER (WHERE age BETWEEN 8 AND 14), 0) FROM paid
  UNION ALL
  SELECT 'monthly', coalesce(sum(amount) FILTER (WHERE age BETWEEN 0 AND 30), 0),
         coalesce(sum(amount) FILTER (WHERE age BETWEEN 31 AND 60), 0) FROM paid
),
cents AS (
  SELECT period, cur, prev, CAST(abs(cur - prev) * 100 AS HUGEINT) AS diff_c, CAST(prev * 100 AS HUGEINT) AS prev_c
  FROM periods
)
SELECT period, CAST(cur AS DECIMAL(28,2)) AS current, CAST(prev AS DECIMAL(28,2)) AS previous,
       CASE WHEN prev = 0 THEN 'New' WHEN cur >= prev THEN 'up' ELSE 'down' END AS trend,
       CASE WHEN prev = 0 THEN NULL
            ELSE CAST(((2 * diff_c * 1000 + prev_c) // (2 * prev_c)) AS DOUBLE) / 10 END AS pct_change
FROM cents
