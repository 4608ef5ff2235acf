WITH msgs AS (SELECT DISTINCT seq, event_ts, gateway_hash, line FROM auth_feed WHERE line LIKE '*%'),
parts AS (SELECT seq, event_ts, gateway_hash, string_split_regex(line, '[ \t]+') AS f FROM msgs),
fields AS (
  SELECT seq, event_ts, gateway_hash, coalesce(f[2], '') AS rhid, coalesce(f[3], '') AS m, coalesce(f[4], '') AS u,
         coalesce(f[5], '') AS d, lower(regexp_replace(coalesce(f[8], ''), '[\r\n ]', '', 'g')) AS mac_address
  FROM parts
)
SELECT seq, event_ts, gateway_hash, rhid,
       CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS minutes,
       CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS upload_rate,
       CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS download_rate,
       mac_address
FROM fields WHERE mac_address NOT IN ('', 'n/a')
