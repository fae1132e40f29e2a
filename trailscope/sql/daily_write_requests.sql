-- Daily write activity of the latest 7 days with writes.
WITH t AS (
  SELECT *, CASE WHEN principal_id IS NULL AND identity_arn IS NULL AND access_key_id IS NULL
                 THEN concat_ws(chr(31), '-', coalesce(identity_type, chr(1)), coalesce(invoked_by, chr(1)))
                 ELSE concat_ws(chr(31), '+', coalesce(principal_id, chr(1)), coalesce(identity_arn, chr(1)),
                                coalesce(access_key_id, chr(1))) END AS ident
  FROM trail WHERE NOT read_only
), days AS (SELECT DISTINCT event_date FROM t ORDER BY event_date DESC LIMIT 7)
SELECT event_date, count(*) AS writes, count(DISTINCT event_source) AS services,
       count(DISTINCT ident) AS identities, count(DISTINCT request_id) AS requests
FROM t WHERE event_date IN (SELECT event_date FROM days)
GROUP BY event_date
