-- Per calling and target service: calls and actions.
WITH si AS (SELECT invoked_by AS caller_service, event_source AS target_service, event_name AS action,
                   count(*) AS interaction_count
            FROM trail WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL GROUP BY ALL)
SELECT caller_service, target_service, CAST(sum(interaction_count) AS BIGINT) AS calls,
       string_agg(action, ', ' ORDER BY lower(action), action) AS actions
FROM si GROUP BY ALL ORDER BY calls DESC, caller_service, target_service LIMIT 25
