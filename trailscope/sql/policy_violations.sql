-- Launches breaking the launch policy, with every reason.
SELECT event_id, event_time, identity_arn, instance_type, source_ip, hour,
  concat(CASE WHEN bad_type THEN 'instanceType invalido; ' ELSE '' END,
         CASE WHEN bad_ip THEN 'IP no corporativa; ' ELSE '' END,
         CASE WHEN bad_hour THEN 'Fuera de horario; ' ELSE '' END) AS reasons
FROM (
  SELECT *, coalesce(instance_type IS NOT NULL AND instance_type NOT IN ('t3.micro', 't3.small'), false) AS bad_type,
         coalesce(source_ip IS NOT NULL AND NOT starts_with(source_ip, '192.168.'), false) AS bad_ip,
         NOT (hour BETWEEN 9 AND 18) AS bad_hour
  FROM (SELECT *, json_extract_string(request_parameters, '$.instanceType') AS instance_type,
               CAST(hour(event_time) AS INTEGER) AS hour
        FROM trail WHERE event_name = 'RunInstances'))
WHERE bad_type OR bad_ip OR bad_hour
