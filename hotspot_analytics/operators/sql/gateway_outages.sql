WITH msgs AS (
  SELECT DISTINCT seq, event_ts,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.gateway_hash') = 'VARCHAR'
              THEN json_extract_string(body, '$.gateway_hash') END END AS gateway_hash
  FROM heartbeats
),
gaps AS (
  SELECT gateway_hash, event_ts AS silent_from,
         lead(event_ts) OVER (PARTITION BY gateway_hash ORDER BY event_ts) AS silent_to, max(event_ts) OVER () AS log_end
  FROM msgs WHERE gateway_hash <> ''
)
SELECT gateway_hash, silent_from, silent_to,
       (epoch_us(coalesce(silent_to, log_end)) - epoch_us(silent_from)) // 60000000 AS minutes
FROM gaps WHERE epoch_us(coalesce(silent_to, log_end)) - epoch_us(silent_from) > 3600000000
