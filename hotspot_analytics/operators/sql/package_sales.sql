WITH msgs AS (SELECT DISTINCT seq, event_ts, trim(pkg) AS pkg, response FROM purchases),
asked AS (
  SELECT seq, event_ts, CASE WHEN regexp_full_match(pkg, '[+-]?[0-9]+') THEN TRY_CAST(pkg AS BIGINT) END AS package_id,
         CASE WHEN json_valid(response) THEN json_extract_string(response, '$.CheckoutRequestID') END AS checkout_id,
         CASE WHEN json_valid(response) THEN json_type(response, '$.ResponseCode') = 'VARCHAR'
              AND json_extract_string(response, '$.ResponseCode') = '0' END AS accepted
  FROM msgs
),
firsts AS (
  SELECT checkout_id, package_id FROM asked WHERE accepted
  QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY event_ts, seq) = 1
)
SELECT CAST(date_trunc('month', timezone('UTC', p.created_at)) AS DATE) AS month, f.package_id, k.name,
       count(*) AS sales, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28,2)) AS revenue
FROM payments p LEFT JOIN firsts f USING (checkout_id) LEFT JOIN packages k ON k.id = f.package_id
WHERE upper(p.status) = 'PAID'
GROUP BY 1, 2, 3
