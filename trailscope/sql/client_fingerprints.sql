-- Calls per client tool.
WITH c AS (
  SELECT *, CASE
    WHEN contains(lower(user_agent), 'aws-cli') THEN 'AWS CLI'
    WHEN contains(lower(user_agent), 'boto3') THEN 'Boto3 (Python)'
    WHEN contains(lower(user_agent), 'console') AND contains(lower(user_agent), 'mozilla') THEN 'AWS Web Console'
    WHEN contains(lower(user_agent), 'console') THEN 'AWS Console (otro)'
    WHEN contains(lower(user_agent), 'terraform') THEN 'Terraform'
    WHEN contains(lower(user_agent), 'pulumi') THEN 'Pulumi'
    WHEN contains(lower(user_agent), 'kops') THEN 'Kops'
    WHEN contains(lower(user_agent), 'eksctl') THEN 'eksctl'
    WHEN contains(lower(user_agent), 'cloudformation') THEN 'CloudFormation (managed)'
    WHEN contains(lower(user_agent), 'awsservice') OR user_agent = 'autoscaling.amazonaws.com' THEN 'Servicio AWS Interno'
    WHEN contains(lower(user_agent), 'botocore') THEN 'Botocore (generico)'
    WHEN contains(lower(user_agent), 'aws-sdk-') THEN 'AWS SDK (otro lenguaje)'
    WHEN user_agent IS NULL THEN 'Sin User-Agent'
    ELSE left(user_agent, 50) END AS client_type
  FROM trail)
SELECT client_type, count(*) AS events, count(DISTINCT event_source) AS services,
       ((2000 * count(*) FILTER (WHERE read_only) + count(*)) // (2 * count(*))) / 10.0 AS pct_reads
FROM c GROUP BY client_type
