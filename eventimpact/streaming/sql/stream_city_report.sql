WITH pairs AS (
    SELECT t.city, t.type, t.severity, w.event_id IS NOT NULL AS wet
    FROM traffic_events t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
)
SELECT city, type,
    count(*) FILTER (NOT wet) AS no_weather_count,
    nullif(avg(severity) FILTER (NOT wet), 0) AS no_weather_avg,
    count(*) FILTER (wet) AS rain_count,
    nullif(avg(severity) FILTER (wet), 0) AS rain_avg,
    rain_avg - no_weather_avg AS severity_difference
FROM pairs
WHERE city IN (SELECT city FROM report_cities) AND type IN (SELECT type FROM report_types)
GROUP BY city, type
