-- Operation mix of the lambda service.
WITH g AS (SELECT event_name, count(*) AS events FROM trail
           WHERE event_source = 'lambda.amazonaws.com' AND event_name IS NOT NULL GROUP BY event_name)
SELECT event_name, events, ((2000 * events + (SELECT sum(events) FROM g)) // (2 * (SELECT sum(events) FROM g))) / 10.0 AS pct,
  CASE WHEN starts_with(lower(event_name), 'get') OR starts_with(lower(event_name), 'list') THEN 'ConfigRead'
       WHEN regexp_matches(lower(event_name), '^(create|update|put|delete)') THEN 'ConfigWrite'
       WHEN contains(lower(event_name), 'invoke') THEN 'Execution'
       WHEN contains(lower(event_name), 'permission') OR contains(lower(event_name), 'policy') THEN 'Security'
       WHEN contains(lower(event_name), 'tag') THEN 'Tagging' ELSE 'Other' END AS category
FROM g
