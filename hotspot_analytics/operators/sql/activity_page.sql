WITH a AS (
  SELECT s.mac_address, s.gateway_hash, s.rhid, p.id AS payment_id, p.created_at AS session_time, p.amount,
         p.status AS p_status, p.phone, p.duration_minutes, p.processed
  FROM client_sessions s JOIN payments p ON s.id = p.session_id
), o AS (SELECT row_number() OVER (ORDER BY (rhid IS NOT NULL AND duration_minutes > 0) DESC NULLS LAST, session_time DESC, payment_id DESC) AS position, mac_address, gateway_hash, rhid, payment_id, session_time, amount, p_status, phone, duration_minutes, processed FROM a)
SELECT * FROM o WHERE position BETWEEN 11 AND 15
