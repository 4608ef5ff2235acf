WITH msgs AS (SELECT DISTINCT seq, event_ts, body FROM callbacks),
typed AS (
  SELECT seq, event_ts,
         CASE WHEN json_valid(body) THEN json_type(body, '$.Body.stkCallback') END AS cbt,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Body.stkCallback.CheckoutRequestID') END AS cid,
         CASE WHEN json_valid(body) THEN json_type(body, '$.Body.stkCallback.ResultCode') END AS rt,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Body.stkCallback.ResultCode') END AS rv
  FROM msgs
)
SELECT seq, event_ts,
       CASE WHEN cbt = 'OBJECT' THEN cid END AS checkout_id,
       CASE WHEN cbt = 'OBJECT' THEN coalesce(rt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(rv AS DOUBLE) = 0, false) END AS success,
       CASE WHEN cbt IS DISTINCT FROM 'OBJECT' THEN 'bad_json' END AS reject_reason
FROM typed
