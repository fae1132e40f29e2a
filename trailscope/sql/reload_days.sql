-- Rows of the reloaded days: the first ledgered day, the last day and a day before the feed.
WITH d AS (SELECT coalesce((SELECT min(event_date) FROM trail WHERE event_date IN (SELECT ingested_date FROM load_ledger)),
                           (SELECT min(event_date) FROM trail)) AS first_day, (SELECT max(event_date) FROM trail) AS last_day)
SELECT trail.* EXCLUDE (delivered_at, page_id, _copy_nulls, _copy_hash, _envelope_resources, _record_resources)
FROM trail, d WHERE event_date IN (d.first_day, d.last_day)
