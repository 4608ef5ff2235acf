WITH msgs AS (SELECT DISTINCT seq, event_ts, body FROM callbacks WHERE event_ts < TIMESTAMPTZ '2025-03-31 00:00:00+00'),
typed AS (SELECT seq, event_ts, json_extract(CASE WHEN json_valid(body) THEN body END, '$.Body.stkCallback') AS cb FROM msgs),
latest AS (
  SELECT json_extract_string(cb, '$.CheckoutRequestID') AS checkout_id, event_ts,
         json_type(cb, '$.ResultCode') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           AND TRY_CAST(json_extract_string(cb, '$.ResultCode') AS DOUBLE) = 0 AS success,
         list_filter(json_extract(cb, '$.CallbackMetadata.Item[*]'), lambda i: json_extract_string(i, '$.Name') = 'Amount')[1] AS item
  FROM typed WHERE json_type(cb) = 'OBJECT' AND json_extract_string(cb, '$.CheckoutRequestID') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY event_ts DESC, seq DESC) = 1
),
money AS (
  SELECT checkout_id, CASE WHEN success THEN event_ts END AS received_at,
         CASE WHEN success IS NOT TRUE THEN 0 WHEN json_type(item, '$.Value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract_string(item, '$.Value') AS DECIMAL(18,2)) END AS received, TRUE AS told
  FROM latest
),
booked AS (SELECT checkout_id, sum(amount) AS booked, count(*) AS bookings FROM payments WHERE upper(status) = 'PAID' GROUP BY 1),
both_sides AS (
  SELECT coalesce(m.checkout_id, b.checkout_id) AS checkout_id, received_at,
         CAST(CASE WHEN told THEN received ELSE 0 END AS DECIMAL(18,2)) AS received,
         CAST(coalesce(booked, 0) AS DECIMAL(28,2)) AS booked, coalesce(bookings, 0) AS bookings
  FROM money m FULL JOIN booked b ON m.checkout_id = b.checkout_id
)
SELECT * FROM both_sides WHERE received IS NULL OR received <> booked
