-- Updates with no successful create of the same resource in the 24 hours before.
WITH t AS (SELECT *, coalesce(json_extract_string(request_parameters, '$.functionName'),
                              json_extract_string(request_parameters, '$.bucketName'),
                              json_extract_string(request_parameters, '$.tableName'),
                              json_extract_string(request_parameters, '$.roleName'),
                              json_extract_string(request_parameters, '$.stackName')) AS resource
           FROM trail WHERE event_name IS NOT NULL),
u AS (SELECT * FROM t WHERE resource IS NOT NULL AND starts_with(lower(event_name), 'update')),
c AS (SELECT * FROM t WHERE resource IS NOT NULL AND error_code IS NULL AND starts_with(lower(event_name), 'create'))
SELECT u.event_id, u.event_time, u.event_source, u.event_name, u.resource, u.identity_arn
FROM u WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.event_source = u.event_source AND c.resource = u.resource
                         AND c.event_time >= u.event_time - INTERVAL 24 HOUR AND c.event_time < u.event_time)
