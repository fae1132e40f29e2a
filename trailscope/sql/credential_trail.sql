-- Every issued key with its grant, the start of its chain of grants, and its use.
WITH RECURSIVE issued AS (
  SELECT *, json_extract_string(response_elements, '$.credentials.accessKeyId') AS issued_key FROM trail
  WHERE event_name ILIKE 'AssumeRole%' AND error_code IS NULL),
grants AS (
  SELECT issued_key, event_time AS granted_at, json_extract_string(request_parameters, '$.roleArn') AS role_arn,
         coalesce(identity_arn, invoked_by) AS caller, access_key_id AS parent
  FROM issued WHERE issued_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY issued_key ORDER BY event_time, event_id) = 1),
chain AS (
  SELECT issued_key, parent, caller AS origin, [issued_key] AS path FROM grants
  UNION ALL
  SELECT c.issued_key, g.parent, g.caller, list_append(c.path, g.issued_key)
  FROM chain AS c JOIN grants AS g ON g.issued_key = c.parent WHERE NOT list_contains(c.path, g.issued_key)),
ends AS (SELECT issued_key, origin, len(path) AS hops FROM chain WHERE parent IS NULL OR parent NOT IN (SELECT issued_key FROM grants)),
used AS (
  SELECT access_key_id AS issued_key, count(*) AS uses, count(error_code) AS errors, count(DISTINCT event_source) AS services,
         min(event_time) AS first_use, max(event_time) AS last_use
  FROM trail WHERE access_key_id IS NOT NULL GROUP BY 1)
SELECT issued_key, granted_at, role_arn, caller, origin, CAST(hops AS INTEGER) AS hops, coalesce(uses, 0) AS uses,
       coalesce(errors, 0) AS errors, coalesce(services, 0) AS services, first_use, last_use
FROM grants LEFT JOIN ends USING (issued_key) LEFT JOIN used USING (issued_key)
