-- Calls per (calling service, target service, operation).
SELECT invoked_by AS caller_service, event_source AS target_service, event_name AS action,
       count(*) AS interaction_count
FROM trail WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL
GROUP BY ALL
