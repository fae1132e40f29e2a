-- Latest permission failures.
SELECT event_id, event_time, event_name, event_source, error_code, error_message, identity_arn,
       json_extract_string(request_parameters, '$.roleArn') AS role_arn,
       json_extract_string(request_parameters, '$.policyArn') AS policy_arn, source_ip
FROM trail WHERE event_name IS NOT NULL
  AND regexp_matches(lower(error_code), '^(accessdenied|unauthorized|forbidden)')
ORDER BY event_time DESC, event_id LIMIT 20
