-- Long-lived user keys: per user and key.
WITH t AS (SELECT * FROM trail WHERE identity_type = 'IAMUser' AND access_key_id IS NOT NULL),
s AS (SELECT user_name, identity_arn, access_key_id,
             string_agg(event_source, ',' ORDER BY lower(event_source), event_source) AS service_list
      FROM (SELECT DISTINCT user_name, identity_arn, access_key_id, event_source FROM t) GROUP BY ALL)
SELECT g.user_name, g.identity_arn, g.access_key_id, g.events, g.services, s.service_list, g.first_seen, g.last_seen
FROM (SELECT user_name, identity_arn, access_key_id, count(*) AS events, count(DISTINCT event_source) AS services,
             min(event_time) AS first_seen, max(event_time) AS last_seen FROM t GROUP BY ALL) g
JOIN s ON g.user_name IS NOT DISTINCT FROM s.user_name AND g.identity_arn IS NOT DISTINCT FROM s.identity_arn
      AND g.access_key_id IS NOT DISTINCT FROM s.access_key_id
