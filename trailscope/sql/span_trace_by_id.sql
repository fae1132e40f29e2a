-- Everything during the span of each request that was asked for.
WITH spans AS (SELECT request_id AS traced_request, min(event_time) AS lo, max(event_time) AS hi FROM trail
               WHERE event_name IS NOT NULL AND request_id IN (SELECT request_id FROM trace_requests) GROUP BY 1)
SELECT traced_request, event_id, event_time, CAST((epoch_us(event_time) - epoch_us(lo)) // 1000 AS BIGINT) AS ms_from_start,
       event_name, event_source, identity_type, issuer_name, coalesce(error_code, 'OK') AS outcome,
       json_extract_string(request_parameters, '$.functionName') AS function_name,
       json_extract_string(request_parameters, '$.tableName') AS table_name,
       json_extract_string(request_parameters, '$.Key') AS item_key, source_ip, request_id
FROM trail JOIN spans ON event_time BETWEEN lo AND hi WHERE event_name IS NOT NULL
