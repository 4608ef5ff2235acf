SELECT * FROM payments
WHERE upper(status) = 'PAID'
  AND created_at >= TIMESTAMPTZ '2025-01-29 00:00:00+00'
  AND created_at <= TIMESTAMPTZ '2025-03-30 18:00:00+00'
