-- Latest API gateway entry calls.
SELECT event_id, event_time, request_id, json_extract_string(request_parameters, '$.resource') AS resource,
       json_extract_string(request_parameters, '$.httpMethod') AS http_method,
       json_extract_string(request_parameters, '$.stage') AS stage, identity_arn, source_ip
FROM trail WHERE event_name IS NOT NULL AND event_source = 'apigateway.amazonaws.com'
  AND (contains(lower(event_name), 'invoke') OR contains(lower(event_name), 'execute'))
ORDER BY event_time DESC, event_id LIMIT 5
