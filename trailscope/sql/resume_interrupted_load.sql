-- A resumed load stores the same rows as one uninterrupted load.
SELECT * EXCLUDE (delivered_at, page_id, _copy_nulls, _copy_hash, _envelope_resources, _record_resources)
FROM trail WHERE event_date NOT IN (SELECT ingested_date FROM load_ledger)
