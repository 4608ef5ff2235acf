SELECT id, checkout_id, phone, amount, status, mac_address, duration_minutes, processed, gateway_hash,
       session_id, rhid, created_at
FROM payments
