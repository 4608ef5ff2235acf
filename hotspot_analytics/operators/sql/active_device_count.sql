WITH a AS (
  SELECT s.mac_address, s.gateway_hash, s.rhid, p.id AS payment_id, p.created_at AS session_time, p.amount,
         p.status AS p_status, p.phone, p.duration_minutes, p.processed
  FROM client_sessions s JOIN payments p ON s.id = p.session_id
)
SELECT count(DISTINCT mac_address) AS active_devices FROM a
WHERE rhid IS NOT NULL AND upper(p_status) = 'PAID' AND processed = 1 AND duration_minutes > 0
