-- Daily pulse of the latest 14 days.
WITH t AS (
  SELECT *, CASE WHEN principal_id IS NULL AND identity_arn IS NULL AND access_key_id IS NULL
                 THEN concat_ws(chr(31), '-', coalesce(identity_type, chr(1)), coalesce(invoked_by, chr(1)))
                 ELSE concat_ws(chr(31), '+', coalesce(principal_id, chr(1)), coalesce(identity_arn, chr(1)),
                                coalesce(access_key_id, chr(1))) END AS ident
  FROM trail
), days AS (SELECT DISTINCT event_date FROM t ORDER BY event_date DESC LIMIT 14)
SELECT event_date, count(*) AS events, count(DISTINCT event_source) AS services,
       count(DISTINCT ident) AS identities, count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE read_only) AS reads, count(*) FILTER (WHERE NOT read_only) AS writes,
       ((2000 * count(*) FILTER (WHERE read_only) + count(*)) // (2 * count(*))) / 10.0 AS pct_reads
FROM t WHERE event_date IN (SELECT event_date FROM days)
GROUP BY event_date
