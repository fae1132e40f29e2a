-- What the first caller of the latest API entry request did within five seconds of it.
WITH t AS (
  SELECT *, CASE WHEN principal_id IS NULL AND identity_arn IS NULL AND access_key_id IS NULL
                 THEN concat_ws(chr(31), '-', coalesce(identity_type, chr(1)), coalesce(invoked_by, chr(1)))
                 ELSE concat_ws(chr(31), '+', coalesce(principal_id, chr(1)), coalesce(identity_arn, chr(1)),
                                coalesce(access_key_id, chr(1))) END AS ident
  FROM trail WHERE event_name IS NOT NULL),
anchor AS (SELECT ident AS a_ident, event_time AS a_time FROM t WHERE request_id = (SELECT request_id FROM trail WHERE event_name IS NOT NULL AND event_source = 'apigateway.amazonaws.com' AND (contains(lower(event_name), 'invoke') OR contains(lower(event_name), 'execute')) AND request_id IS NOT NULL ORDER BY event_time DESC, event_id LIMIT 1)
           ORDER BY event_time, event_id LIMIT 1)
SELECT event_id, event_time, CAST((epoch_us(event_time) - epoch_us(a_time)) // 1000000 AS BIGINT) AS delta_seconds,
       CASE WHEN error_code IS NULL THEN 'OK' ELSE 'ERROR' END AS status, event_name, event_source, request_id
FROM t JOIN anchor ON t.ident = anchor.a_ident
WHERE event_time BETWEEN a_time - INTERVAL 5 SECOND AND a_time + INTERVAL 5 SECOND
