SELECT gateway_hash, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       row_number() OVER lines AS line, id AS payment_id, created_at AS sold_at, checkout_id, amount,
       CAST(coalesce(sum(amount) OVER lines, 0) AS DECIMAL(28,2)) AS total
FROM payments WHERE upper(status) = 'PAID'
WINDOW lines AS (PARTITION BY gateway_hash, date_trunc('month', created_at AT TIME ZONE 'UTC') ORDER BY created_at, id
                 ROWS UNBOUNDED PRECEDING)
