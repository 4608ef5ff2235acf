WITH g AS (
  SELECT p.id AS payment_id, k.id AS package_id, p.gateway_hash, p.rhid, p.duration_minutes, p.mac_address,
         coalesce(k.upload_rate, 0) AS upload_rate, coalesce(k.download_rate, 0) AS download_rate, p.processed
  FROM payments p LEFT JOIN packages k ON p.amount = k.amount
  WHERE p.status = 'PAID' AND p.duration_minutes > 0 AND p.rhid IS NOT NULL
) SELECT payment_id, package_id, gateway_hash, rhid, duration_minutes, mac_address, upload_rate, download_rate FROM g
