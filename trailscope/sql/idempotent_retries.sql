-- Calls repeated with the same client token.
SELECT event_name, client_token, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen,
       CASE WHEN count(error_code) = 0 THEN 'Repetido, todos OK' ELSE 'Repetido, algun fallo' END AS result
FROM (SELECT *, json_extract_string(request_parameters, '$.clientToken') AS client_token
      FROM trail WHERE event_name IS NOT NULL)
WHERE client_token IS NOT NULL GROUP BY event_name, client_token HAVING count(*) >= 2
ORDER BY events DESC, event_name, client_token LIMIT 15
