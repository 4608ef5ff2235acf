WITH msgs AS (SELECT DISTINCT seq, event_ts, body FROM admin_actions),
acts AS (
  SELECT seq, event_ts, json_extract(body, '$.paymentId') AS pid, json_extract(body, '$.processed') AS pv
  FROM msgs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.action') = 'updateProcessed'
    AND json_type(body, '$.action') = 'VARCHAR'
),
typed AS (
  SELECT seq, event_ts,
         TRY_CAST(TRY_CAST(trim(json_extract_string(pid, '$')) AS DECIMAL(38,10)) AS BIGINT) AS payment_id,
         CASE WHEN pv IS NULL OR json_type(pv) = 'NULL' THEN 0
              WHEN json_type(pv) = 'BOOLEAN' THEN CASE WHEN json_extract_string(pv, '$') = 'true' THEN 1 ELSE 0 END
              WHEN json_type(pv) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CASE WHEN CAST(json_extract_string(pv, '$') AS DOUBLE) <> 0 THEN 1 ELSE 0 END
              WHEN json_type(pv) = 'VARCHAR' THEN CASE WHEN json_extract_string(pv, '$') <> '' THEN 1 ELSE 0 END
              ELSE 1 END AS processed
  FROM acts
),
last AS (SELECT payment_id, arg_max(processed, (event_ts, seq)) AS processed FROM typed
         WHERE payment_id IS NOT NULL GROUP BY payment_id)
SELECT p.id, p.checkout_id, p.phone, p.amount, p.status, p.mac_address, p.duration_minutes,
       CAST(coalesce(l.processed, p.processed) AS INTEGER) AS processed, p.gateway_hash, p.session_id, p.rhid, p.created_at
FROM payments p LEFT JOIN last l ON l.payment_id = p.id
