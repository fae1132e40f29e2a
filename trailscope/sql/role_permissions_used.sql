-- Operations that each role used or was denied.
SELECT issuer_arn, event_source, event_name, count(*) AS calls, count(*) FILTER (denied) AS denied,
       min(event_time) FILTER (NOT denied) AS first_used, max(event_time) FILTER (NOT denied) AS last_used,
       count(DISTINCT principal_id) AS sessions
FROM (SELECT *, coalesce(regexp_matches(error_code, '^(accessdenied|unauthorized|forbidden)', 'i'), false) AS denied FROM trail)
WHERE event_name IS NOT NULL AND issuer_arn IS NOT NULL GROUP BY 1, 2, 3
