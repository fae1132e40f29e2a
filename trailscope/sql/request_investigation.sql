-- Span summary of every API entry request.
WITH t AS (SELECT * FROM trail WHERE event_name IS NOT NULL),
entries AS (SELECT DISTINCT request_id FROM t WHERE event_source = 'apigateway.amazonaws.com'
            AND (contains(lower(event_name), 'invoke') OR contains(lower(event_name), 'execute')) AND request_id IS NOT NULL),
own AS (SELECT request_id, count(*) AS own_events, min(event_time) AS lo, max(event_time) AS hi
        FROM t WHERE request_id IN (SELECT request_id FROM entries) GROUP BY request_id)
SELECT o.request_id, o.own_events, count(*) AS span_events,
       CAST(count(*) - o.own_events AS BIGINT) AS foreign_events,
       count(*) FILTER (WHERE t.error_code IS NOT NULL) AS span_errors,
       count(DISTINCT t.issuer_arn) AS roles,
       CAST((epoch_us(o.hi) - epoch_us(o.lo)) // 1000 AS BIGINT) AS duration_ms
FROM own o JOIN t ON t.event_time BETWEEN o.lo AND o.hi
GROUP BY o.request_id, o.own_events, o.lo, o.hi
