-- Per operation of ec2.
SELECT event_name, count(*) AS events, count(*) FILTER (WHERE read_only) AS reads,
       count(*) FILTER (WHERE NOT read_only) AS writes, count(DISTINCT identity_type) AS identity_types
FROM trail WHERE event_name IS NOT NULL AND event_source = 'ec2.amazonaws.com'
GROUP BY event_name ORDER BY events DESC, event_name LIMIT 30
