-- Totals of the store.
SELECT count(*) AS events, count(DISTINCT event_source) AS services FROM trail
