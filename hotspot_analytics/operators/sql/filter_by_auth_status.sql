WITH a AS (
  SELECT s.mac_address, s.gateway_hash, s.rhid, p.id AS payment_id, p.created_at AS session_time, p.amount,
         p.status AS p_status, p.phone, p.duration_minutes, p.processed
  FROM client_sessions s JOIN payments p ON s.id = p.session_id
),
l AS (SELECT *, CASE WHEN rhid IS NOT NULL AND upper(p_status) = 'PAID' AND processed = 1 THEN 'authenticated'
                     WHEN rhid IS NULL THEN 'pending' END AS auth_filter FROM a)
SELECT mac_address, gateway_hash, rhid, payment_id, session_time, amount, p_status, phone, duration_minutes, processed, auth_filter FROM l WHERE auth_filter IS NOT NULL
