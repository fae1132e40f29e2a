-- Latest failed calls that belong to a request.
SELECT event_id, event_time, event_name, request_id, error_code, error_message, identity_arn, issuer_name
FROM trail WHERE event_name IS NOT NULL AND error_code IS NOT NULL AND request_id IS NOT NULL
ORDER BY event_time DESC, event_id LIMIT 5
