-- Errors that look transient.
SELECT event_name, error_code, error_message, count(*) AS events, min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       CAST(((epoch_us(max(event_time)) - epoch_us(min(event_time))) - (epoch_us(max(event_time)) - epoch_us(min(event_time))) % 1000000) // 1000000 AS BIGINT) AS span_seconds
FROM trail WHERE event_name IS NOT NULL AND error_code IS NOT NULL
  AND (regexp_matches(lower(error_code), 'notyet|notfound|throttl|conflict| propagat')
       OR coalesce(regexp_matches(lower(error_message), 'not yet|not found|still propagat|eventual|retry'), false))
GROUP BY ALL
