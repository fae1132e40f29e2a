-- The credential behind every named event.
SELECT event_id, event_time,
  CASE WHEN identity_type = 'IAMUser' THEN 'Credenciales Largas (Access Key)'
       WHEN event_name = 'AssumeRole' AND identity_type = 'IAMUser' THEN 'Usuario asume Rol'
       WHEN event_name = 'AssumeRole' AND identity_type = 'AWSService' THEN 'Servicio asume Rol'
       WHEN starts_with(lower(principal_id), 'aroa') AND event_name <> 'AssumeRole' THEN 'STS Session (Rol ya asumido)'
       WHEN invoked_by IS NOT NULL THEN 'Service Principal'
       WHEN identity_type = 'AWSService' THEN 'Servicio AWS Interno'
       WHEN mfa_authenticated THEN 'MFA + STS'
       WHEN contains(lower(user_agent), 'botocore') THEN 'CLI/SDK Session'
       WHEN contains(lower(user_agent), 'aws-cli') THEN 'AWS CLI'
       ELSE 'Otro' END AS credential_source,
  identity_type, principal_id, identity_arn, invoked_by, event_name, event_source,
  mfa_authenticated, session_creation_date
FROM trail WHERE event_name IS NOT NULL
