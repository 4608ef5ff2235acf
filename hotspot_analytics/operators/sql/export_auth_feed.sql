WITH grants AS (
  SELECT p.gateway_hash,
         '* ' || p.rhid || ' ' || CAST(p.duration_minutes AS VARCHAR) || ' ' || CAST(coalesce(k.upload_rate, 0) AS VARCHAR)
           || ' ' || CAST(coalesce(k.download_rate, 0) AS VARCHAR) || ' 0 0 ' || coalesce(p.mac_address, 'null') AS line
  FROM payments p LEFT JOIN packages k ON p.amount = k.amount
  WHERE p.status = 'PAID' AND p.duration_minutes > 0 AND p.rhid IS NOT NULL 
    AND p.gateway_hash IS NOT NULL AND p.gateway_hash <> ''
),
gws AS (
  SELECT gateway_hash FROM client_sessions WHERE gateway_hash IS NOT NULL AND gateway_hash <> ''
  UNION SELECT gateway_hash FROM payments WHERE gateway_hash IS NOT NULL AND gateway_hash <> ''
)
SELECT gateway_hash, line FROM grants
UNION ALL
SELECT gateway_hash, '*' FROM gws WHERE gateway_hash NOT IN (SELECT gateway_hash FROM grants)
