-- Per service: operation counts by kind, access pattern and domain.
SELECT event_source, total_operations, write_operations, read_operations, action_operations,
  CASE WHEN pw = 0 THEN 'ReadOnly' WHEN read_operations = 0 THEN 'WriteOnly'
       WHEN pa > 0 THEN 'ActionBased' ELSE 'CRUD' END AS service_pattern,
  CASE WHEN inv > 0 THEN 'Compute/Orchestration'
       WHEN regexp_matches(lower(event_source), 's3|dynamodb|rds') THEN 'DataStorage'
       WHEN regexp_matches(lower(event_source), 'sns|sqs|eventbridge') THEN 'Messaging'
       WHEN regexp_matches(lower(event_source), 'iam|kms|secretsmanager') THEN 'Security'
       WHEN regexp_matches(lower(event_source), 'cloudwatch|logs|xray') THEN 'Observability'
       WHEN regexp_matches(lower(event_source), 'ec2|ecs|eks') THEN 'Compute'
       WHEN regexp_matches(lower(event_source), 'cloudformation|terraform|cloudcontrol') THEN 'Infrastructure'
       ELSE 'Other' END AS service_domain,
  total_calls
FROM (
  SELECT event_source,
    count(DISTINCT event_name) AS total_operations,
    count(*) FILTER (WHERE regexp_matches(lower(event_name), '^(create|put|update|delete|register|add|remove|modify|attach|detach)')) AS write_operations,
    count(*) FILTER (WHERE regexp_matches(lower(event_name), '^(get|list|describe|query|scan|search|fetch|view)')) AS read_operations,
    count(*) FILTER (WHERE regexp_matches(lower(event_name), 'invoke|send|publish|process')) AS action_operations,
    count(*) FILTER (WHERE regexp_matches(lower(event_name), '^(create|put|update|delete|register|add|remove|modify)')) AS pw,
    count(*) FILTER (WHERE regexp_matches(lower(event_name), 'invoke|send|publish')) AS pa,
    count(*) FILTER (WHERE contains(lower(event_name), 'invoke')) AS inv,
    count(*) AS total_calls
  FROM trail WHERE event_name IS NOT NULL GROUP BY event_source
)
