-- Latest role assumptions.
SELECT event_id, event_time, event_name, identity_arn,
       json_extract_string(request_parameters, '$.roleArn') AS role_arn,
       json_extract_string(request_parameters, '$.roleSessionName') AS session_name,
       json_extract_string(response_elements, '$.credentials.accessKeyId') AS issued_key,
       json_extract_string(response_elements, '$.credentials.expiration') AS expiration,
       issuer_name, source_ip
FROM trail WHERE event_name IS NOT NULL AND starts_with(lower(event_name), 'assumerole')
ORDER BY event_time DESC, event_id LIMIT 10
