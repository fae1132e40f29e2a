-- ListBuckets calls in the two hours up to the latest one.
WITH lb AS (SELECT * FROM trail WHERE event_name = 'ListBuckets'),
latest AS (SELECT event_time AS as_of FROM lb ORDER BY event_time DESC, event_id LIMIT 1)
SELECT event_id, event_time, user_name,
  CASE WHEN contains(lower(user_agent), 'aws-cli') THEN 'CLI' WHEN contains(lower(user_agent), 'boto3') THEN 'Boto3'
       WHEN contains(lower(user_agent), 'mozilla') THEN 'Console' END AS client,
  user_agent, source_ip, request_id
FROM lb, latest WHERE event_time > as_of - INTERVAL 2 HOUR
ORDER BY event_time DESC, event_id LIMIT 10
