-- Assumptions in the hour up to the latest one by an assumed-role caller, by callers of its role.
WITH e AS (SELECT * FROM trail WHERE event_name IS NOT NULL AND event_source IS NOT NULL AND region IS NOT NULL),
l AS (SELECT issuer_name AS role, event_time AS as_of FROM e WHERE identity_type = 'AssumedRole' AND issuer_name IS NOT NULL
      AND starts_with(lower(event_name), 'assumerole') ORDER BY event_time DESC, event_id LIMIT 1)
SELECT event_id, event_time, event_name, event_source, identity_arn, principal_id, source_ip
FROM e, l WHERE starts_with(lower(event_name), 'assumerole') AND contains(lower(identity_arn), lower(l.role))
  AND event_time > l.as_of - INTERVAL 1 HOUR
