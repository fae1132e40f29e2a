-- Queue and topic usage.
SELECT event_source, event_name, json_extract_string(request_parameters, '$.QueueUrl') AS queue_url,
       json_extract_string(request_parameters, '$.TopicArn') AS topic_arn,
       json_extract_string(request_parameters, '$.Message') AS message, invoked_by, count(*) AS events
FROM trail WHERE event_name IS NOT NULL AND event_source IN ('sqs.amazonaws.com', 'sns.amazonaws.com')
GROUP BY ALL
ORDER BY event_source, events DESC, event_name NULLS FIRST, queue_url NULLS FIRST, topic_arn NULLS FIRST,
         message NULLS FIRST, invoked_by NULLS FIRST
LIMIT 20
