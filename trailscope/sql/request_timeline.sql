-- Timeline of the latest API entry request.
SELECT event_id, event_time, event_source, event_name, identity_type,
       CASE WHEN error_code IS NULL THEN '✓ EXITO' ELSE '✗ ' || error_code END AS outcome,
       CASE WHEN read_only THEN 'Lectura' ELSE 'Escritura' END AS access, user_name, issuer_name, source_ip
FROM trail WHERE event_name IS NOT NULL AND request_id = (SELECT request_id FROM trail WHERE event_name IS NOT NULL AND event_source = 'apigateway.amazonaws.com' AND (contains(lower(event_name), 'invoke') OR contains(lower(event_name), 'execute')) AND request_id IS NOT NULL ORDER BY event_time DESC, event_id LIMIT 1)
