WITH msgs AS (SELECT DISTINCT seq, event_ts, body FROM callbacks WHERE event_ts < TIMESTAMPTZ '2025-03-31 00:00:00+00'),
typed AS (SELECT seq, event_ts, json_extract(CASE WHEN json_valid(body) THEN body END, '$.Body.stkCallback') AS cb FROM msgs),
latest AS (
  SELECT json_extract_string(cb, '$.CheckoutRequestID') AS checkout_id, event_ts AS paid_at, cb,
         json_extract(cb, '$.CallbackMetadata.Item[*]') AS items
  FROM typed WHERE json_type(cb) = 'OBJECT' AND json_extract_string(cb, '$.CheckoutRequestID') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY event_ts DESC, seq DESC) = 1
),
paid AS (
  SELECT checkout_id, paid_at,
         list_filter(items, lambda i: json_extract_string(i, '$.Name') = 'Amount')[1] AS amount,
         list_filter(items, lambda i: json_extract_string(i, '$.Name') = 'PhoneNumber')[1] AS phone
  FROM latest
  WHERE json_type(cb, '$.ResultCode') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract_string(cb, '$.ResultCode') AS DOUBLE) = 0
),
stored AS (
  SELECT checkout_id, max(processed = 1) AS connected, min(id) AS payment_id FROM payments
  WHERE checkout_id IS NOT NULL GROUP BY 1
)
SELECT p.checkout_id, p.paid_at,
       CASE WHEN json_type(p.amount, '$.Value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(p.amount, '$.Value') AS DECIMAL(18,2)) END AS amount,
       json_extract_string(p.phone, '$.Value') AS phone, s.payment_id,
       CASE WHEN s.payment_id IS NULL THEN 'no_payment' WHEN upper(y.status) IS DISTINCT FROM 'PAID' THEN 'not_settled'
            WHEN y.rhid IS NULL THEN 'no_token' ELSE 'not_acknowledged' END AS reason
FROM paid p LEFT JOIN stored s USING (checkout_id) LEFT JOIN payments y ON y.id = s.payment_id
WHERE s.connected IS NOT TRUE
