-- Use of each resource and its latest successful change.
WITH touched AS (
  SELECT DISTINCT event_id, event_time, name FROM (
    SELECT event_id, event_time, unnest(_envelope_resources).ResourceName AS name FROM trail
    UNION ALL
    SELECT event_id, event_time, json_extract_string(unnest(CAST(_record_resources AS JSON[])), '$.ARN') FROM trail
    WHERE json_type(_record_resources) = 'ARRAY')
  WHERE name <> ''),
used AS (
  SELECT *, coalesce(principal_id, identity_arn, access_key_id) IS NULL AS service FROM trail JOIN touched USING (event_id, event_time))
, changed AS (
  SELECT name, event_time AS changed_at, event_name AS change, identity_arn AS changed_by FROM used WHERE NOT read_only AND error_code IS NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY event_time DESC, event_id) = 1)
SELECT name AS resource_name, count(*) AS events,
       count(DISTINCT CASE WHEN service THEN [identity_type, invoked_by] ELSE [principal_id, identity_arn, access_key_id] END) AS identities,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) FILTER (NOT read_only AND error_code IS NULL) AS changes, any_value(changed_at) AS last_change,
       any_value(change) AS last_change_name, any_value(changed_by) AS last_changed_by
FROM used LEFT JOIN changed USING (name) GROUP BY name
