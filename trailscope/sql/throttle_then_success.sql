-- A throttled call followed by a success of the same operation in the same request.
WITH t AS (SELECT * FROM trail WHERE event_name IS NOT NULL AND request_id IS NOT NULL),
th AS (SELECT request_id, event_name, count(*) AS throttles,
              arg_min(event_time, (event_time, event_id)) AS ft, arg_min(event_id, (event_time, event_id)) AS fid
       FROM t WHERE contains(lower(error_code), 'throttl') GROUP BY ALL)
SELECT th.request_id, th.event_name, th.throttles, th.ft AS first_throttle, min(t.event_time) AS recovered_at
FROM th JOIN t ON t.request_id = th.request_id AND t.event_name = th.event_name
WHERE t.error_code IS NULL AND (t.event_time > th.ft OR (t.event_time = th.ft AND t.event_id > th.fid))
GROUP BY th.request_id, th.event_name, th.throttles, th.ft
