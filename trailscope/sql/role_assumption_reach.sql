-- Roles each holder reaches through chains of successful assumptions, with the fewest hops.
WITH RECURSIVE edges AS (
  SELECT DISTINCT holder, role_arn FROM (
    SELECT CASE WHEN identity_type = 'AssumedRole' THEN issuer_arn WHEN identity_arn IS NOT NULL THEN identity_arn
                ELSE invoked_by END AS holder,
           json_extract_string(request_parameters, '$.roleArn') AS role_arn
    FROM trail WHERE event_name IS NOT NULL AND starts_with(lower(event_name), 'assumerole') AND error_code IS NULL)
  WHERE holder IS NOT NULL AND role_arn IS NOT NULL),
reach(holder, role_arn, hops) AS (
  SELECT holder, role_arn, 1 FROM edges
  UNION
  SELECT r.holder, e.role_arn, r.hops + 1 FROM reach r JOIN edges e ON e.holder = r.role_arn WHERE r.hops < 64)
SELECT holder, role_arn, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY holder, role_arn
