-- One risk row per identity.
WITH t AS (SELECT *, CASE WHEN principal_id IS NULL AND identity_arn IS NULL AND access_key_id IS NULL THEN concat_ws(chr(31), '-', coalesce(identity_type, chr(1)), coalesce(invoked_by, chr(1))) ELSE concat_ws(chr(31), '+', coalesce(principal_id, chr(1)), coalesce(identity_arn, chr(1)), coalesce(access_key_id, chr(1))) END AS ident FROM trail WHERE event_name IS NOT NULL)
SELECT arg_min_null(principal_id, (event_time, event_id)) AS principal_id, arg_min_null(identity_arn, (event_time, event_id)) AS identity_arn,
       arg_min_null(access_key_id, (event_time, event_id)) AS access_key_id,
       arg_min_null(identity_type, (event_time, event_id)) AS identity_type, arg_min_null(invoked_by, (event_time, event_id)) AS invoked_by,
       count(*) AS events,
       count(*) FILTER (WHERE starts_with(lower(error_code), 'accessdenied')) AS denials,
       count(*) FILTER (WHERE (identity_type = 'IAMUser' AND NOT mfa_authenticated AND regexp_matches(lower(event_name), 'create|delete|put|attach|detach') AND regexp_matches(lower(event_name), 'role|policy|user|group|accesskey'))) AS sensitive_no_mfa,
       count(*) FILTER (WHERE (identity_account IS NOT NULL AND recipient_account_id IS NOT NULL AND identity_account <> recipient_account_id)) AS cross_account,
       count(*) FILTER (WHERE (NOT read_only AND identity_type IN ('IAMUser', 'AssumedRole') AND NOT (hour(event_time) BETWEEN 9 AND 18 AND dayofweek(event_time) BETWEEN 1 AND 5))) AS off_hours_writes,
       count(DISTINCT source_ip) AS source_ips
FROM t GROUP BY ident
