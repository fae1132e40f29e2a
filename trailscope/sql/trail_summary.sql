-- One-row overview of the trail.
SELECT count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT event_source) AS services, count(DISTINCT event_name) AS operations,
       CAST(CAST(max(event_time) AS DATE) - CAST(min(event_time) AS DATE) AS INTEGER) AS days_span
FROM trail
