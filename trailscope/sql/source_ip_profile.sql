-- Busiest source addresses.
WITH t AS (SELECT * FROM trail WHERE source_ip IS NOT NULL),
ty AS (SELECT source_ip, string_agg(identity_type, ',' ORDER BY lower(identity_type), identity_type) AS identity_types
       FROM (SELECT DISTINCT source_ip, identity_type FROM t WHERE identity_type IS NOT NULL) GROUP BY source_ip)
SELECT g.source_ip, g.events, g.services, g.principals, g.first_seen, g.last_seen, ty.identity_types
FROM (SELECT source_ip, count(*) AS events, count(DISTINCT event_source) AS services,
             count(DISTINCT principal_id) AS principals, min(event_time) AS first_seen, max(event_time) AS last_seen
      FROM t GROUP BY source_ip) g LEFT JOIN ty USING (source_ip)
ORDER BY events DESC, source_ip LIMIT 15
