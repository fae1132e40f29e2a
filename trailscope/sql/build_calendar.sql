-- Hourly calendar over the trail's days.
WITH b AS (SELECT min(event_date) AS d0, max(event_date) AS d1 FROM trail),
h AS (SELECT unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS calendar_hour FROM b)
SELECT calendar_hour, CAST(calendar_hour AS DATE) AS calendar_date, CAST(hour(calendar_hour) AS INTEGER) AS hour,
       CAST(year(calendar_hour) AS INTEGER) AS year_num, CAST(month(calendar_hour) AS INTEGER) AS month_num,
       CAST(day(calendar_hour) AS INTEGER) AS day_num, CAST(dayofweek(calendar_hour) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(calendar_hour) AS INTEGER) AS week_of_year, dayname(calendar_hour) AS day_name,
       monthname(calendar_hour) AS month_name, dayofweek(calendar_hour) IN (0, 6) AS is_weekend,
       (hour(calendar_hour) BETWEEN 9 AND 18 AND dayofweek(calendar_hour) BETWEEN 1 AND 5) AS is_business_hours,
       CASE WHEN hour(calendar_hour) <= 5 THEN 'night' WHEN hour(calendar_hour) <= 11 THEN 'morning'
            WHEN hour(calendar_hour) <= 17 THEN 'afternoon' ELSE 'evening' END AS hour_block
FROM h
