-- Addresses with more than five access denials.
WITH t AS (SELECT * FROM trail WHERE event_name IS NOT NULL AND starts_with(lower(error_code), 'accessdenied')),
ops AS (SELECT source_ip, string_agg(event_name, ',' ORDER BY lower(event_name), event_name) AS operations
        FROM (SELECT DISTINCT source_ip, event_name FROM t) GROUP BY source_ip)
SELECT g.source_ip, g.arns, g.events, g.services, o.operations, g.first_seen, g.last_seen,
       CAST(((epoch_us(g.last_seen) - epoch_us(g.first_seen)) - (epoch_us(g.last_seen) - epoch_us(g.first_seen)) % 60000000) // 60000000 AS BIGINT) AS span_minutes
FROM (SELECT source_ip, count(DISTINCT identity_arn) AS arns, count(*) AS events, count(DISTINCT event_source) AS services,
             min(event_time) AS first_seen, max(event_time) AS last_seen FROM t GROUP BY source_ip) g
JOIN ops o ON g.source_ip IS NOT DISTINCT FROM o.source_ip
WHERE g.events > 5
