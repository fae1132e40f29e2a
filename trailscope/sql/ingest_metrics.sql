-- Dry-run load report.
WITH p AS (
  SELECT *, CASE WHEN EventRecord IS NOT NULL AND EventRecord <> '' AND ltrim(EventRecord) LIKE '{%' AND json_valid(EventRecord)
                 THEN CAST(EventRecord AS JSON) END AS j
  FROM trail_events),
c AS (
  SELECT *, json_extract_string(j, '$.eventTime') AS et, json_extract_string(j, '$.errorCode') AS code,
    CASE WHEN regexp_matches(json_extract_string(j, '$.eventTime'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(json_extract_string(j, '$.eventTime') AS TIMESTAMPTZ) END AS ts
  FROM p),
s AS (
  SELECT *, CASE WHEN EventRecord IS NOT NULL AND EventRecord <> '' AND j IS NULL THEN 'failed'
                 WHEN coalesce(et, '') <> '' AND ts IS NULL THEN 'failed'
                 WHEN coalesce(EventId, '') = '' OR coalesce(et, '') = '' OR coalesce(EventSource, '') = '' THEN 'skipped'
                 ELSE 'processed' END AS status
  FROM c)
SELECT count(*) FILTER (WHERE status = 'processed') AS processed, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(DISTINCT EventSource) FILTER (WHERE status = 'processed' AND EventSource <> '') AS services,
       count(DISTINCT code) FILTER (WHERE status = 'processed' AND code <> '') AS error_codes
FROM s
