WITH a AS (
  SELECT s.mac_address, s.gateway_hash, s.rhid, p.id AS payment_id, p.created_at AS session_time, p.amount,
         p.status AS p_status, p.phone, p.duration_minutes, p.processed
  FROM client_sessions s JOIN payments p ON s.id = p.session_id
)
SELECT payment_id,
       CASE WHEN phone IS NULL OR phone = '' THEN 'Guest' ELSE phone END AS payer,
       CASE WHEN rhid IS NULL OR rhid = '' THEN 'PENDING' ELSE 'ACTIVE' END AS auth_label,
       CASE WHEN processed IS NOT NULL AND processed <> 0 THEN 'PROCESSED' ELSE 'PENDING' END AS processed_label,
       coalesce(duration_minutes > 0, false) AS has_time,
       coalesce(duration_minutes, 0) AS minutes,
       CASE WHEN p_status IS NULL OR p_status = '' THEN 'Unknown' ELSE p_status END AS status
FROM a
