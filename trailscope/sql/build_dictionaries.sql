-- The eight value dictionaries with digest ids.
SELECT dictionary, value, left(sha256(value), 32) AS id FROM (
  SELECT DISTINCT 'operation' AS dictionary, event_name AS value FROM trail
  UNION SELECT 'service', event_source FROM trail UNION SELECT 'agent', user_agent FROM trail
  UNION SELECT 'region', region FROM trail UNION SELECT 'type', event_type FROM trail
  UNION SELECT 'category', event_category FROM trail UNION SELECT 'error_code', error_code FROM trail
  UNION SELECT 'invoker', invoked_by FROM trail)
WHERE value IS NOT NULL
