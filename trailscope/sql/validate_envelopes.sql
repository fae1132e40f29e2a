-- Status and reason of every envelope row.
WITH p AS (
  SELECT *, CASE WHEN EventRecord IS NOT NULL AND EventRecord <> '' AND ltrim(EventRecord) LIKE '{%' AND json_valid(EventRecord)
                 THEN CAST(EventRecord AS JSON) END AS j
  FROM trail_events),
c AS (
  SELECT *, json_extract_string(j, '$.eventTime') AS et,
    CASE WHEN regexp_matches(json_extract_string(j, '$.eventTime'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(json_extract_string(j, '$.eventTime') AS TIMESTAMPTZ) END AS ts
  FROM p),
r AS (
  SELECT page_id, EventId AS event_id,
    CASE WHEN EventRecord IS NOT NULL AND EventRecord <> '' AND j IS NULL THEN 'bad_json'
         WHEN coalesce(et, '') <> '' AND ts IS NULL THEN 'bad_time'
         WHEN coalesce(EventId, '') = '' THEN 'missing_event_id'
         WHEN coalesce(et, '') = '' THEN 'missing_event_time'
         WHEN coalesce(EventSource, '') = '' THEN 'missing_event_source' END AS reason,
    j, EventSource
  FROM c)
SELECT page_id, event_id,
  CASE WHEN reason IN ('bad_json', 'bad_time') THEN 'failed' WHEN reason IS NOT NULL THEN 'skipped' ELSE 'processed' END AS status,
  reason
FROM r
