WITH msgs AS (SELECT DISTINCT seq, payload FROM acks),
bodies AS (SELECT regexp_replace(replace(payload, '*', ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS body
           FROM msgs WHERE payload LIKE '*%' AND length(payload) > 1),
toks AS (SELECT DISTINCT unnest(regexp_split_to_array(body, '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+')) AS rhid FROM bodies)
SELECT id, checkout_id, phone, amount, status, mac_address, duration_minutes,
       CASE WHEN status = 'PAID' AND rhid IN (SELECT rhid FROM toks WHERE rhid <> '') THEN 1 ELSE processed END AS processed,
       gateway_hash, session_id, rhid, created_at
FROM payments
