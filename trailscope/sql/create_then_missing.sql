-- Every create followed within a minute by a not-found error on the same bucket.
WITH t AS (SELECT *, json_extract_string(request_parameters, '$.bucketName') AS res
           FROM trail WHERE event_name IS NOT NULL)
SELECT a.res AS resource, a.event_id AS create_event_id, a.event_time AS create_time, a.event_name AS create_name,
       b.event_id AS error_event_id, b.event_time AS error_time, b.event_name AS error_name, b.error_code,
       CAST((epoch_us(b.event_time) - epoch_us(a.event_time)) // 1000000 AS BIGINT) AS gap_seconds
FROM t a JOIN t b ON a.res = b.res
WHERE a.error_code IS NULL AND contains(lower(a.event_name), 'create')
  AND (contains(lower(b.error_code), 'notfound') OR contains(lower(b.error_code), 'nosuch'))
  AND epoch_us(b.event_time) - epoch_us(a.event_time) > 0
  AND epoch_us(b.event_time) - epoch_us(a.event_time) < 60000000
