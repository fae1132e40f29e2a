-- The trail rows of days not in the ledger.
SELECT * EXCLUDE (delivered_at, page_id, _copy_nulls, _copy_hash, _envelope_resources, _record_resources)
FROM trail WHERE event_date NOT IN (SELECT ingested_date FROM load_ledger)
