-- Per day security digest.
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE regexp_matches(lower(error_code), '^(accessdenied|unauthorized|forbidden)')) AS denials,
       count(*) FILTER (WHERE (identity_account IS NOT NULL AND recipient_account_id IS NOT NULL AND identity_account <> recipient_account_id)) AS cross_account,
       count(*) FILTER (WHERE (identity_type = 'IAMUser' AND NOT mfa_authenticated AND regexp_matches(lower(event_name), 'create|delete|put|attach|detach') AND regexp_matches(lower(event_name), 'role|policy|user|group|accesskey'))) AS sensitive_no_mfa,
       count(*) FILTER (WHERE (NOT read_only AND identity_type IN ('IAMUser', 'AssumedRole') AND NOT (hour(event_time) BETWEEN 9 AND 18 AND dayofweek(event_time) BETWEEN 1 AND 5))) AS off_hours_writes,
       count(*) FILTER (WHERE event_name = 'ConsoleLogin' AND error_code IS NOT NULL) AS failed_signins
FROM trail WHERE event_name IS NOT NULL GROUP BY event_date
