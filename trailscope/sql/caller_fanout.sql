-- Services reached by each calling service.
SELECT invoked_by AS caller_service, count(DISTINCT event_source) AS targets, count(*) AS calls
FROM trail WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL GROUP BY invoked_by
