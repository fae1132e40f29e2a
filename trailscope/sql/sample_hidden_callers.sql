-- A seeded sample of hidden callers in the trail's last 24 hours.
SELECT event_id, event_time, identity_type, invoked_by, issuer_name, user_agent, source_ip, request_parameters
FROM trail WHERE event_name IS NOT NULL
  AND event_time > (SELECT max(event_time) FROM trail) - INTERVAL 24 HOUR
  AND identity_type IS NOT NULL AND identity_type <> 'IAMUser'
  AND (invoked_by IS NOT NULL OR coalesce(contains(lower(issuer_name), 'service'), false))
ORDER BY md5(concat_ws('|', '42', event_id, strftime(event_time, '%Y-%m-%d %H:%M:%S'))), event_id, event_time
LIMIT 5
