-- People on a browser, sign-in and MFA checks excluded.
SELECT event_id, event_time, event_name, event_source, identity_type, user_name, user_agent, source_ip
FROM trail
WHERE event_name IS NOT NULL AND event_source IS NOT NULL AND region IS NOT NULL
  AND identity_type IN ('IAMUser', 'AssumedRole', 'SAMLUser', 'WebIdentityUser')
  AND (contains(lower(user_agent), 'mozilla') OR contains(lower(user_agent), 'safari')
       OR contains(lower(user_agent), 'chrome') OR contains(lower(user_agent), 'firefox'))
  AND NOT contains(lower(user_name), 'service')
  AND event_name NOT IN ('ConsoleLogin', 'CheckMfa')
