-- Most called operations with their share of all named calls.
WITH g AS (SELECT event_name, event_source, count(*) AS events, min(event_time) AS first_seen,
                  max(event_time) AS last_seen
           FROM trail WHERE event_name IS NOT NULL GROUP BY ALL)
SELECT event_name, event_source, events,
       ((20000 * events + (SELECT sum(events) FROM g)) // (2 * (SELECT sum(events) FROM g))) / 100.0 AS pct,
       first_seen, last_seen
FROM g ORDER BY events DESC, event_name, event_source LIMIT 20
