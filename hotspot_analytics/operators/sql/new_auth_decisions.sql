WITH g AS (
  SELECT p.id AS payment_id, k.id AS package_id, p.gateway_hash, p.rhid, p.duration_minutes, p.mac_address,
         coalesce(k.upload_rate, 0) AS upload_rate, coalesce(k.download_rate, 0) AS download_rate, p.processed
  FROM payments p LEFT JOIN packages k ON p.amount = k.amount
  WHERE p.status = 'PAID' AND p.duration_minutes > 0 AND p.rhid IS NOT NULL
),
m AS (SELECT payment_id, package_id, gateway_hash, rhid, duration_minutes, lower(coalesce(mac_address, 'null')) AS mac_address,
             upload_rate, download_rate FROM g WHERE processed = 0),
m2 AS (SELECT * FROM m WHERE mac_address NOT IN ('', 'n/a'))
SELECT payment_id, package_id, gateway_hash, rhid, duration_minutes, mac_address, upload_rate, download_rate,
       CASE WHEN EXISTS (SELECT 1 FROM router_clients r WHERE r.gateway_hash = m2.gateway_hash
                         AND lower(r.mac_address) = m2.mac_address) THEN 'AUTH' ELSE 'WAITING' END AS decision
FROM m2
