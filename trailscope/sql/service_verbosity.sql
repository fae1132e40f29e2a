-- Services by operation vocabulary.
SELECT event_source, operations, events, ((20 * events + operations) // (2 * operations)) / 10.0 AS calls_per_operation
FROM (SELECT event_source, count(DISTINCT event_name) AS operations, count(*) AS events
      FROM trail WHERE event_name IS NOT NULL GROUP BY event_source)
ORDER BY operations DESC, events DESC, event_source LIMIT 15
