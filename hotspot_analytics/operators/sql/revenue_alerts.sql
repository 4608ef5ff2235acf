WITH ticks AS (
  SELECT t FROM generate_series(TIMESTAMPTZ '2025-03-23 00:00:00+00', TIMESTAMPTZ '2025-03-30 18:00:00+00',
                                INTERVAL 30 SECOND) g(t)
),
paid AS (
  SELECT created_at, amount FROM payments
  WHERE upper(status) = 'PAID' AND amount IS NOT NULL AND created_at <= TIMESTAMPTZ '2025-03-30 18:00:00+00'
    AND created_at >= TIMESTAMPTZ '2025-03-23 00:00:00+00'
),
totals AS (
  SELECT t, coalesce((SELECT sum(amount) FROM paid
                      WHERE CAST(timezone('UTC', paid.created_at) AS DATE) = CAST(timezone('UTC', t) AS DATE)
                        AND paid.created_at <= t), 0) AS day_total
  FROM ticks
),
marked AS (
  SELECT t, day_total, max(day_total) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM totals
)
SELECT t AS tick, CAST(day_total AS DECIMAL(28,2)) AS day_total FROM marked
WHERE t > TIMESTAMPTZ '2025-03-23 00:00:00+00' AND day_total > mark
