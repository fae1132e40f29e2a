-- Activity per identity type.
SELECT identity_type, count(*) AS events, count(DISTINCT event_source) AS services,
       count(DISTINCT event_name) AS operations, count(DISTINCT principal_id) AS principals,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM trail WHERE event_name IS NOT NULL GROUP BY identity_type
