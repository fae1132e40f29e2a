-- The newest 500 envelopes of each day, among rows with a readable record time.
WITH p AS (
  SELECT *, CASE WHEN EventRecord IS NOT NULL AND EventRecord <> '' AND ltrim(EventRecord) LIKE '{%' AND json_valid(EventRecord)
                 THEN CAST(EventRecord AS JSON) END AS j
  FROM trail_events),
c AS (
  SELECT EventId AS event_id, page_id, delivered_at,
    CASE WHEN regexp_matches(json_extract_string(j, '$.eventTime'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN date_trunc('second', try_cast(json_extract_string(j, '$.eventTime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS event_time
  FROM p)
SELECT event_id, page_id, event_time, event_date FROM (
  SELECT *, CAST(event_time AS DATE) AS event_date,
         row_number() OVER (PARTITION BY CAST(event_time AS DATE)
                            ORDER BY event_time DESC, event_id NULLS FIRST, page_id NULLS FIRST, delivered_at NULLS FIRST) AS rn
  FROM c WHERE event_time IS NOT NULL)
WHERE rn <= 500
