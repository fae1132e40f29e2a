-- Roles named in requests, least recently referenced first.
SELECT role_arn, count(*) AS "references", max(event_time) AS last_reference
FROM (SELECT json_extract_string(request_parameters, '$.roleArn') AS role_arn, event_time
      FROM trail WHERE event_name IS NOT NULL)
WHERE role_arn IS NOT NULL GROUP BY role_arn
ORDER BY last_reference, role_arn LIMIT 20
