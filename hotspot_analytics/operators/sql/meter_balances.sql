WITH msgs AS (SELECT DISTINCT seq, event_ts, body FROM heartbeats WHERE event_ts >= TIMESTAMPTZ '2025-03-31 00:00:00+00'),
beats AS (
  SELECT json_extract_string(body, '$.gateway_hash') AS gateway_hash, count(DISTINCT seq) AS n
  FROM msgs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.gateway_hash') = 'VARCHAR'
    AND json_extract_string(body, '$.gateway_hash') <> ''
  GROUP BY 1
)
SELECT p.id, p.checkout_id, p.phone, p.amount, p.status, p.mac_address,
       CASE WHEN p.status = 'PAID' AND p.processed = 1 AND p.duration_minutes > 0
            THEN greatest(0, p.duration_minutes - 2 * coalesce(b.n, 0)) ELSE p.duration_minutes END AS duration_minutes,
       p.processed, p.gateway_hash, p.session_id, p.rhid, p.created_at
FROM payments p LEFT JOIN beats b ON b.gateway_hash = p.gateway_hash
