-- Errors in the latest API entry request's span.
WITH b AS (SELECT min(event_time) AS lo, max(event_time) AS hi FROM trail WHERE event_name IS NOT NULL AND request_id = (SELECT request_id FROM trail WHERE event_name IS NOT NULL AND event_source = 'apigateway.amazonaws.com' AND (contains(lower(event_name), 'invoke') OR contains(lower(event_name), 'execute')) AND request_id IS NOT NULL ORDER BY event_time DESC, event_id LIMIT 1)),
s AS (SELECT trail.*, b.lo FROM trail, b WHERE event_name IS NOT NULL AND event_time BETWEEN b.lo AND b.hi)
SELECT event_id, event_time, event_name, event_source, error_code, error_message,
       json_extract_string(request_parameters, '$.functionName') AS function_name,
       json_extract_string(request_parameters, '$.tableName') AS table_name
FROM s WHERE error_code IS NOT NULL
