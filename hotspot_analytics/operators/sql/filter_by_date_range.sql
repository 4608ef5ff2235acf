WITH a AS (
  SELECT s.mac_address, s.gateway_hash, s.rhid, p.id AS payment_id, p.created_at AS session_time, p.amount,
         p.status AS p_status, p.phone, p.duration_minutes, p.processed
  FROM client_sessions s JOIN payments p ON s.id = p.session_id
) SELECT mac_address, gateway_hash, rhid, payment_id, session_time, amount, p_status, phone, duration_minutes, processed FROM a
WHERE CAST(timezone('UTC', session_time) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-15'
