-- Events per day and service, and of all services, against the median of working days or weekends.
WITH days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM trail),
services AS (SELECT DISTINCT event_source FROM trail UNION ALL SELECT NULL FROM (SELECT 1 FROM trail LIMIT 1)),
counted AS (
  SELECT d.event_date, s.event_source, isodow(d.event_date) > 5 AS weekend,
         (SELECT count(*) FROM trail AS t WHERE t.event_date = d.event_date
            AND (s.event_source IS NULL OR t.event_source = s.event_source)) AS events
  FROM days AS d, services AS s),
usual AS (SELECT event_source, weekend, median(events) AS usual FROM counted GROUP BY ALL),
spread AS (
  SELECT c.event_source, c.weekend, u.usual, median(abs(c.events - u.usual)) AS spread
  FROM counted AS c JOIN usual AS u ON c.event_source IS NOT DISTINCT FROM u.event_source AND c.weekend = u.weekend GROUP BY ALL)
SELECT c.event_date, c.event_source, c.events, s.usual, s.spread, CASE WHEN s.spread > 0 THEN (c.events - s.usual) / s.spread END AS score
FROM counted AS c JOIN spread AS s ON c.event_source IS NOT DISTINCT FROM s.event_source AND c.weekend = s.weekend
