-- Events that daily loads of the run day and the day before store, with the day of the run.
SELECT event_id, event_time, event_date, event_name, event_source,
       greatest(event_date, CAST(delivered_at AS DATE)) AS loaded_on
FROM trail WHERE CAST(delivered_at AS DATE) <= event_date + 1
