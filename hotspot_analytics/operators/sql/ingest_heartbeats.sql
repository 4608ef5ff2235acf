WITH msgs AS (SELECT DISTINCT seq, event_ts, body FROM heartbeats),
typed AS (
  SELECT seq, event_ts,
         CASE WHEN json_valid(body) THEN json_type(body) END AS t,
         try(json_type(body, '$.gateway_hash')) AS gt,
         try(json_extract_string(body, '$.gateway_hash')) AS g
  FROM msgs
)
SELECT seq, event_ts,
       CASE WHEN t = 'OBJECT' AND gt = 'VARCHAR' AND g <> '' THEN g END AS gateway_hash,
       CASE WHEN t IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN gt IS DISTINCT FROM 'VARCHAR' OR g = '' THEN 'no_gateway' END AS reject_reason
FROM typed
