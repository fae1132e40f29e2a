-- Latest sensitive changes by users without MFA.
SELECT event_id, event_time, event_name, user_name, source_ip,
       json_extract_string(request_parameters, '$.roleArn') AS role_arn,
       json_extract_string(request_parameters, '$.policyArn') AS policy_arn
FROM trail WHERE event_name IS NOT NULL AND identity_type = 'IAMUser' AND NOT mfa_authenticated
  AND regexp_matches(lower(event_name), 'create|delete|put|attach|detach')
  AND regexp_matches(lower(event_name), 'role|policy|user|group|accesskey')
ORDER BY event_time DESC, event_id LIMIT 15
