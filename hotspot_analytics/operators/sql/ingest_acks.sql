WITH msgs AS (SELECT DISTINCT seq, event_ts, payload FROM acks),
bodies AS (
  SELECT seq, event_ts,
         regexp_replace(replace(payload, '*', ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS body
  FROM msgs WHERE payload LIKE '*%' AND length(payload) > 1
),
toks AS (SELECT seq, event_ts, unnest(regexp_split_to_array(body, '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+')) AS rhid FROM bodies)
SELECT DISTINCT seq, event_ts, rhid FROM toks WHERE rhid <> ''
