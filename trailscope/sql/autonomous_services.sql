-- Services acting on their own.
WITH t AS (SELECT * FROM trail WHERE event_name IS NOT NULL
           AND (identity_type = 'AWSService' OR invoked_by IS NOT NULL)),
ops AS (SELECT DISTINCT event_source, event_name FROM t),
lists AS (SELECT event_source, string_agg(event_name, ', ' ORDER BY lower(event_name), event_name) AS operation_list
          FROM ops GROUP BY event_source)
SELECT a.event_source, a.events, a.operations, l.operation_list
FROM (SELECT event_source, count(*) AS events, count(DISTINCT event_name) AS operations
      FROM t GROUP BY event_source) a JOIN lists l USING (event_source)
ORDER BY events DESC, event_source LIMIT 15
