WITH parts AS (
  SELECT DISTINCT gateway_hash, timezone('UTC', event_ts) AS start, string_split_regex(line, '[ \t]+') AS f
  FROM auth_feed WHERE line LIKE '*%'
),
grants AS (
  SELECT gateway_hash, start, start + TRY_CAST(f[3] AS BIGINT) * INTERVAL 1 MINUTE AS stop,
         lower(regexp_replace(coalesce(f[8], ''), '[\r\n ]', '', 'g')) AS mac
  FROM parts WHERE regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) > 0
),
valid AS (SELECT * FROM grants WHERE mac NOT IN ('', 'n/a', 'null')),
moments AS (
  SELECT DISTINCT gateway_hash, CAST(d AS DATE) AS day, greatest(start, d) AS moment
  FROM (SELECT *, unnest(generate_series(date_trunc('day', start), stop - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM valid)
  WHERE d <= DATE '2025-03-31'
),
loads AS (
  SELECT m.gateway_hash, m.day, m.moment, count(DISTINCT v.mac) AS devices
  FROM moments m JOIN valid v ON v.gateway_hash = m.gateway_hash AND v.start <= m.moment AND m.moment < v.stop
  GROUP BY 1, 2, 3
)
SELECT gateway_hash, day, devices AS peak_devices, moment AS peak_at FROM loads
QUALIFY row_number() OVER (PARTITION BY gateway_hash, day ORDER BY devices DESC, moment) = 1
