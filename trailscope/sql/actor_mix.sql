-- Share of events per actor class.
WITH a AS (
  SELECT CASE WHEN identity_type = 'IAMUser' THEN 'IAM User (humano)'
              WHEN identity_type = 'AssumedRole' AND contains(lower(user_agent), 'mozilla') THEN 'Humano via Console'
              WHEN identity_type = 'AssumedRole' THEN 'Aplicacion/CLI via Rol'
              WHEN identity_type = 'AWSService' THEN 'Servicio AWS'
              WHEN invoked_by IS NOT NULL THEN 'Cross-Service Call'
              ELSE identity_type END AS actor, count(*) AS events
  FROM trail GROUP BY 1)
SELECT actor, events, ((2000 * events + (SELECT sum(events) FROM a)) // (2 * (SELECT sum(events) FROM a))) / 10.0 AS pct
FROM a
