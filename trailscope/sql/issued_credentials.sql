-- Latest credentials issued by AssumeRole.
SELECT event_id, event_time, identity_arn, json_extract_string(request_parameters, '$.roleArn') AS role_arn,
       json_extract_string(response_elements, '$.credentials.accessKeyId') AS issued_key,
       left(json_extract_string(response_elements, '$.credentials.sessionToken'), 8) AS token_prefix,
       json_extract_string(response_elements, '$.sourceIdentity') AS source_identity
FROM trail WHERE event_name = 'AssumeRole'
ORDER BY event_time DESC, event_id LIMIT 5
