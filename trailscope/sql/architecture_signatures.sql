-- Evidence for four architecture patterns.
WITH t AS (SELECT * FROM trail WHERE event_name IS NOT NULL),
both_ AS (SELECT a.request_id, a.f AS lo, l.m AS hi FROM
            (SELECT request_id, min(event_time) AS f FROM t WHERE request_id IS NOT NULL AND event_source = 'apigateway.amazonaws.com'
               AND contains(lower(event_name), 'invoke') GROUP BY request_id) a
            JOIN (SELECT request_id, max(event_time) AS m FROM t WHERE request_id IS NOT NULL AND event_source = 'lambda.amazonaws.com'
               AND contains(lower(event_name), 'invoke') GROUP BY request_id) l USING (request_id)
          WHERE l.m >= a.f)
SELECT 'event_driven' AS signature, count(*) AS occurrences, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM t WHERE event_source = 'lambda.amazonaws.com' AND invoked_by IN ('events.amazonaws.com', 'sns.amazonaws.com')
UNION ALL SELECT 'api_to_lambda', count(*), min(lo), max(hi) FROM both_
UNION ALL SELECT 'container_orchestration', count(*), min(event_time), max(event_time) FROM t
  WHERE invoked_by IN ('ecs.amazonaws.com', 'eks.amazonaws.com') AND (event_source = 'ec2.amazonaws.com' OR event_name = 'PassRole')
UNION ALL SELECT 'iac_deployment', count(*), min(event_time), max(event_time) FROM t WHERE invoked_by = 'cloudformation.amazonaws.com'
