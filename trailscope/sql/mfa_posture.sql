-- Calls with and without MFA per identity type.
SELECT CASE WHEN mfa_authenticated THEN '✓ Con MFA' ELSE '✗ Sin MFA' END AS mfa_state, identity_type,
       count(*) AS events, count(DISTINCT event_name) AS operations, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM trail WHERE event_name IS NOT NULL AND identity_type IN ('IAMUser', 'AssumedRole')
GROUP BY ALL
