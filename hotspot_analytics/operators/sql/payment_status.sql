WITH ids AS (
  SELECT DISTINCT json_extract_string(response, '$.CheckoutRequestID') AS checkout_id
  FROM purchases WHERE response IS NOT NULL AND json_valid(response)
),
firsts AS (SELECT checkout_id, arg_min(status, id) AS status, arg_min(processed, id) AS processed
           FROM payments WHERE checkout_id IS NOT NULL GROUP BY checkout_id)
SELECT i.checkout_id, coalesce(f.status, 'NOT_FOUND') AS status, f.processed,
       coalesce(f.status = 'PAID' AND f.processed = 1, false) AS connected
FROM ids i LEFT JOIN firsts f ON f.checkout_id = i.checkout_id
WHERE i.checkout_id IS NOT NULL
