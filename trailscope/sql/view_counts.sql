-- Row counts of the five views.
SELECT 'events_enriched' AS view_name, count(*) AS row_count FROM trail
  WHERE event_name IS NOT NULL AND event_source IS NOT NULL AND region IS NOT NULL
UNION ALL SELECT 'service_interactions', count(*) FROM (SELECT DISTINCT invoked_by, event_source, event_name FROM trail
  WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL)
UNION ALL SELECT 'human_activity', count(*) FROM trail
  WHERE event_name IS NOT NULL AND event_source IS NOT NULL AND region IS NOT NULL
  AND identity_type IN ('IAMUser', 'AssumedRole', 'SAMLUser', 'WebIdentityUser')
  AND (contains(lower(user_agent), 'mozilla') OR contains(lower(user_agent), 'safari')
       OR contains(lower(user_agent), 'chrome') OR contains(lower(user_agent), 'firefox'))
  AND NOT contains(lower(user_name), 'service') AND event_name NOT IN ('ConsoleLogin', 'CheckMfa')
UNION ALL SELECT 'credential_analysis', count(*) FROM trail WHERE event_name IS NOT NULL
UNION ALL SELECT 'service_classification', count(DISTINCT event_source) FROM trail WHERE event_name IS NOT NULL
