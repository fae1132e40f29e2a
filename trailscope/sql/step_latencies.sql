-- Time between consecutive calls of the latest API entry request.
SELECT event_id, event_time, CAST(step AS INTEGER) AS step, event_name, event_source, latency_ms,
  CASE WHEN latency_ms < 10 THEN '⚡ Rapido (cached)' WHEN latency_ms < 100 THEN '✓ Normal'
       WHEN latency_ms < 500 THEN '⚠️ Lento' ELSE '🔴 Muy lento o timeout' END AS label
FROM (SELECT *, row_number() OVER w AS step,
             CAST((epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) // 1000 AS BIGINT) AS latency_ms
      FROM trail WHERE event_name IS NOT NULL AND request_id = (SELECT request_id FROM trail WHERE event_name IS NOT NULL AND event_source = 'apigateway.amazonaws.com' AND (contains(lower(event_name), 'invoke') OR contains(lower(event_name), 'execute')) AND request_id IS NOT NULL ORDER BY event_time DESC, event_id LIMIT 1)
      WINDOW w AS (ORDER BY event_time, event_id))
