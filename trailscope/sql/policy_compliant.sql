-- Launches satisfying the launch policy.
SELECT event_id, event_time, identity_arn, json_extract_string(request_parameters, '$.instanceType') AS instance_type,
       source_ip,
       json_extract_string(request_parameters, '$.tagSpecificationSet.items[0].tags[0].key') AS tag_key,
       json_extract_string(request_parameters, '$.tagSpecificationSet.items[0].tags[0].value') AS tag_value,
       CAST(hour(event_time) AS INTEGER) AS hour, dayname(event_time) AS day_name
FROM trail WHERE event_name = 'RunInstances'
  AND json_extract_string(request_parameters, '$.instanceType') IN ('t3.micro', 't3.small')
  AND starts_with(source_ip, '192.168.')
  AND hour(event_time) BETWEEN 9 AND 18 AND dayofweek(event_time) BETWEEN 1 AND 5
