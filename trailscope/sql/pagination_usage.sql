-- Paging behaviour per caller of list-style operations.
WITH t AS (SELECT identity_arn,
             json_extract_string(request_parameters, '$.NextToken') AS nt_u,
             json_extract_string(request_parameters, '$.nextToken') AS nt_l,
             json_extract_string(request_parameters, '$.MaxResults') AS mr_u,
             json_extract_string(request_parameters, '$.maxResults') AS mr_l
           FROM trail WHERE event_name IS NOT NULL
             AND (regexp_matches(lower(event_name), 'list|describe|query|scan') OR regexp_matches(lower(event_name), 'get.*page')))
SELECT identity_arn, count(*) AS events,
       count(*) FILTER (WHERE nt_u IS NOT NULL OR nt_l IS NOT NULL) AS with_token,
       count(*) FILTER (WHERE mr_u IS NOT NULL OR mr_l IS NOT NULL) AS with_max,
       ((2000 * count(*) FILTER (WHERE nt_u IS NOT NULL) + count(*)) // (2 * count(*))) / 10.0 AS pct_next_token
FROM t GROUP BY identity_arn HAVING count(*) > 5
