-- Days of the trail that the ledger has not recorded.
SELECT event_date, count(*) AS n_events FROM trail
WHERE event_date NOT IN (SELECT ingested_date FROM load_ledger) GROUP BY event_date
