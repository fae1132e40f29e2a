-- Requests whose errors spread over several services.
SELECT request_id, count(*) AS error_events, count(DISTINCT event_source) AS error_services,
       min(event_time) AS first_error, max(event_time) AS last_error,
       string_agg(error_code, ' → ' ORDER BY event_time, event_id) AS error_path
FROM trail WHERE event_name IS NOT NULL AND request_id IS NOT NULL AND error_code IS NOT NULL
GROUP BY request_id HAVING count(*) >= 2 AND count(DISTINCT event_source) >= 2
