-- Latest writes outside business hours.
SELECT event_id, event_time, event_name, identity_arn, CAST(hour(event_time) AS INTEGER) AS hour,
       dayname(event_time) AS day_name, source_ip, '⚠️ Fuera de horario' AS label,
       json_extract_string(request_parameters, '$.instanceType') AS instance_type,
       json_extract_string(request_parameters, '$.bucketName') AS bucket_name
FROM trail WHERE event_name IS NOT NULL AND NOT read_only AND identity_type IN ('IAMUser', 'AssumedRole')
  AND NOT (hour(event_time) BETWEEN 9 AND 18 AND dayofweek(event_time) BETWEEN 1 AND 5)
ORDER BY event_time DESC, event_id LIMIT 20
