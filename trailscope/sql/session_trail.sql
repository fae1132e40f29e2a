-- The busiest role session over the trail's last day.
WITH s AS (SELECT split_part(principal_id, ':', -1) AS session, count(*) AS n FROM trail
           WHERE event_name IS NOT NULL AND contains(principal_id, ':') GROUP BY 1 ORDER BY n DESC, session LIMIT 1)
SELECT event_id, event_time, event_name, event_source, principal_id,
       CASE WHEN error_code IS NULL THEN 'OK' ELSE 'ERROR' END AS status, source_ip
FROM trail, s WHERE event_name IS NOT NULL AND contains(lower(principal_id), lower(':' || s.session))
  AND event_time > (SELECT max(event_time) FROM trail) - INTERVAL 1 DAY
ORDER BY event_time, event_id LIMIT 20
