-- Operations and addresses that an actor first used a week or more after its first event.
WITH acted AS (SELECT *, coalesce(issuer_arn, identity_arn, principal_id, invoked_by) AS actor FROM trail),
uses AS (
  SELECT actor, 'operation' AS kind, event_source || ':' || event_name AS value, event_time, event_id FROM acted
  UNION ALL SELECT actor, 'address', source_ip, event_time, event_id FROM acted),
used AS (
  SELECT actor, kind, value, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS events,
         first(event_id ORDER BY event_time, event_id) AS first_event_id
  FROM uses WHERE actor IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3),
began AS (SELECT actor, min(event_time) AS began FROM acted GROUP BY 1)
SELECT actor, kind, value, first_seen, last_seen, events, first_event_id,
       (SELECT count(*) FROM used AS o WHERE o.kind = u.kind AND o.value = u.value AND o.first_seen < u.first_seen) AS known_to
FROM used AS u JOIN began USING (actor) WHERE first_seen >= began + INTERVAL 168 HOUR
