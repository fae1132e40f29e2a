-- The enriched view rebuilt from the star equals the enriched view.
SELECT event_id, event_time, event_name, event_source, region, identity_type, principal_id, user_agent, error_code
FROM trail WHERE event_name IS NOT NULL AND event_source IS NOT NULL AND region IS NOT NULL
