-- Latest calls of the autoscaling control loop.
SELECT event_id, event_time, event_name, event_source,
       json_extract_string(request_parameters, '$.instancesSet.items[0].instanceId') AS instance_id,
       json_extract_string(request_parameters, '$.includeAllInstances') AS all_instances,
       CASE WHEN error_code IS NULL THEN 'OK' ELSE 'FALLO' END AS outcome
FROM trail WHERE event_name IS NOT NULL
  AND (invoked_by = 'autoscaling.amazonaws.com' OR coalesce(contains(lower(issuer_name), 'autoscaling'), false))
ORDER BY event_time DESC, event_id LIMIT 20
