-- Ledgered days with events that first arrived after the day's load had finished.
SELECT ingested_date, execution_time, count(*) AS day_events,
       count(*) FILTER (delivered_at > execution_time) AS late_events,
       min(delivered_at) FILTER (delivered_at > execution_time) AS first_late,
       max(delivered_at) FILTER (delivered_at > execution_time) AS last_late
FROM trail JOIN load_ledger ON event_date = ingested_date
GROUP BY ingested_date, execution_time HAVING late_events > 0
