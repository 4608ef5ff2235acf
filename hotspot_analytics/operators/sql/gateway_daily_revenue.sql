SELECT gateway_hash, CAST(timezone('UTC', created_at) AS DATE) AS day,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue, count(*) AS payments,
       count(DISTINCT phone) AS payers
FROM payments WHERE upper(status) = 'PAID'
GROUP BY 1, 2
