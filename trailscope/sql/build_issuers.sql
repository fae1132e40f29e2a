-- Session issuers with fields from their earliest event.
SELECT issuer_principal_id, issuer_arn, arg_min_null(issuer_type, (event_time, event_id)) AS issuer_type,
       arg_min_null(issuer_name, (event_time, event_id)) AS issuer_name,
       arg_min_null(issuer_account, (event_time, event_id)) AS issuer_account, count(*) AS n_events
FROM trail WHERE issuer_arn IS NOT NULL OR issuer_principal_id IS NOT NULL GROUP BY ALL
