-- Distinct errors.
SELECT DISTINCT error_code, error_message, event_name, event_source, event_time
FROM trail WHERE event_name IS NOT NULL AND error_code IS NOT NULL
