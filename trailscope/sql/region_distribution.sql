-- Regional spread of global and storage services.
WITH g AS (SELECT event_source, region, count(*) AS events FROM trail
           WHERE event_name IS NOT NULL AND region IS NOT NULL
             AND event_source IN ('iam.amazonaws.com', 'cloudfront.amazonaws.com', 'route53.amazonaws.com',
                                  's3.amazonaws.com', 'organizations.amazonaws.com')
           GROUP BY ALL)
SELECT event_source, region, events,
       ((2000 * events + sum(events) OVER (PARTITION BY event_source)) // (2 * sum(events) OVER (PARTITION BY event_source))) / 10.0 AS pct
FROM g
