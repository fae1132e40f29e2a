-- Requests of several calls, with the operation path in order of first occurrence.
WITH t AS (SELECT * FROM trail WHERE event_name IS NOT NULL AND request_id IS NOT NULL),
ordered AS (SELECT request_id, event_name, row_number() OVER (PARTITION BY request_id, event_name ORDER BY event_time, event_id) AS rn,
                   event_time, event_id FROM t),
path AS (SELECT request_id, string_agg(event_name, ' → ' ORDER BY event_time, event_id) AS operation_path
         FROM ordered WHERE rn = 1 GROUP BY request_id)
SELECT g.request_id, g.events, g.services, p.operation_path, g.first_seen, g.last_seen,
       CAST((epoch_us(g.last_seen) - epoch_us(g.first_seen)) // 1000 AS BIGINT) AS duration_ms
FROM (SELECT request_id, count(*) AS events, count(DISTINCT event_source) AS services, min(event_time) AS first_seen,
             max(event_time) AS last_seen FROM t GROUP BY request_id HAVING count(*) >= 2) g
JOIN path p USING (request_id)
ORDER BY events DESC, request_id LIMIT 10
