-- Latest cross-account calls.
SELECT event_id, event_time, event_name, event_source, identity_arn, identity_account, recipient_account_id,
       '⚠ CROSS-ACCOUNT' AS access
FROM trail WHERE event_name IS NOT NULL AND identity_account IS NOT NULL AND recipient_account_id IS NOT NULL
  AND identity_account <> recipient_account_id
ORDER BY event_time DESC, event_id LIMIT 10
