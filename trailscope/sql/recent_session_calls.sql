-- Calls in the hour up to the latest session call, by that session.
WITH e AS (SELECT * FROM trail WHERE event_name IS NOT NULL AND event_source IS NOT NULL AND region IS NOT NULL),
l AS (SELECT split_part(principal_id, ':', -1) AS session, event_time AS as_of FROM e WHERE contains(principal_id, ':')
      ORDER BY event_time DESC, event_id LIMIT 1)
SELECT event_id, event_time, event_name, event_source, principal_id, error_code, source_ip
FROM e, l WHERE contains(lower(principal_id), lower(l.session)) AND event_time > l.as_of - INTERVAL 1 HOUR
