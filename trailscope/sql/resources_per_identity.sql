-- Distinct resources that each identity touched on each day.
WITH touched AS (
  SELECT DISTINCT event_id, event_time, name FROM (
    SELECT event_id, event_time, unnest(_envelope_resources).ResourceName AS name FROM trail
    UNION ALL
    SELECT event_id, event_time, json_extract_string(unnest(CAST(_record_resources AS JSON[])), '$.ARN') FROM trail
    WHERE json_type(_record_resources) = 'ARRAY')
  WHERE name <> ''),
used AS (
  SELECT *, coalesce(principal_id, identity_arn, access_key_id) IS NULL AS service FROM trail JOIN touched USING (event_id, event_time))
SELECT event_date, principal_id, identity_arn, access_key_id, CASE WHEN service THEN identity_type END AS identity_type,
       CASE WHEN service THEN invoked_by END AS invoked_by, count(DISTINCT name) AS resources
FROM used GROUP BY 1, 2, 3, 4, 5, 6
