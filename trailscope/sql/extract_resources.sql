-- Resources of each stored event: envelope list, then record list.
WITH e AS (
  SELECT event_id, event_time, generate_subscripts(_envelope_resources, 1) - 1 AS position,
         unnest(_envelope_resources) AS r FROM trail WHERE _envelope_resources IS NOT NULL),
env AS (SELECT event_id, event_time, position, nullif(r.ResourceType, '') AS resource_type,
               nullif(r.ResourceName, '') AS resource_name, CAST(NULL AS VARCHAR) AS account_id FROM e),
n AS (SELECT event_id, event_time, coalesce(len(_envelope_resources), 0) AS n_env,
             CASE WHEN json_type(_record_resources) = 'ARRAY' THEN _record_resources END AS rr FROM trail),
rec AS (SELECT event_id, event_time, n_env + g.i AS position,
               nullif(json_extract_string(rr, '$[' || g.i || '].type'), '') AS resource_type,
               nullif(json_extract_string(rr, '$[' || g.i || '].ARN'), '') AS resource_name,
               json_extract_string(rr, '$[' || g.i || '].accountId') AS account_id
        FROM n, LATERAL (SELECT unnest(range(CAST(json_array_length(rr) AS BIGINT))) AS i) g WHERE rr IS NOT NULL)
SELECT event_id, event_time, CAST(position AS INTEGER) AS position, resource_type, resource_name, account_id FROM env
UNION ALL
SELECT event_id, event_time, CAST(position AS INTEGER), resource_type, resource_name, account_id FROM rec
