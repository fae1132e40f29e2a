-- Trail events with a known operation, service and region.
SELECT * EXCLUDE (delivered_at, page_id, _copy_nulls, _copy_hash, _envelope_resources, _record_resources)
FROM trail
WHERE event_name IS NOT NULL AND event_source IS NOT NULL AND region IS NOT NULL
