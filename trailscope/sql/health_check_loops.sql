-- Polling loops: about one call a minute by the same invoking service.
SELECT invoked_by, principal_id, event_name, count(*) AS events,
       count(*) FILTER (WHERE gap BETWEEN 55000000 AND 65000000) AS loop_gaps,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY invoked_by, principal_id, event_name
                                                                      ORDER BY event_time, event_id)) AS gap
      FROM trail WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL)
GROUP BY ALL HAVING count(*) FILTER (WHERE gap BETWEEN 55000000 AND 65000000) >= 3
