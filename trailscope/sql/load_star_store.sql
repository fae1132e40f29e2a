-- Dictionary values with digest ids, the load that brought them (pages up to 16 October first), and their events.
SELECT dictionary, value, left(sha256(value), 32) AS id,
       CASE WHEN min(delivered_at) <= TIMESTAMP '2026-10-16 00:00:00' THEN 1 ELSE 2 END AS first_load, count(*) AS events
FROM (SELECT delivered_at, unnest([
        {'dictionary': 'operation', 'value': event_name}, {'dictionary': 'service', 'value': event_source},
        {'dictionary': 'agent', 'value': user_agent}, {'dictionary': 'region', 'value': region},
        {'dictionary': 'type', 'value': event_type}, {'dictionary': 'category', 'value': event_category},
        {'dictionary': 'error_code', 'value': error_code}, {'dictionary': 'invoker', 'value': invoked_by}], recursive := true) FROM trail)
WHERE value IS NOT NULL GROUP BY dictionary, value
