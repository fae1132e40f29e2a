-- Minutes from session creation to each use.
SELECT event_id, event_time, principal_id, identity_type, session_creation_date,
       CAST(((epoch_us(event_time) - epoch_us(session_creation_date)) - (epoch_us(event_time) - epoch_us(session_creation_date)) % 60000000) // 60000000 AS BIGINT) AS age_minutes
FROM trail WHERE event_name IS NOT NULL AND session_creation_date IS NOT NULL
