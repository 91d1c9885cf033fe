WITH pairs AS (
    SELECT t.city, t.type, t.severity, w.event_id IS NOT NULL AS wet, w.severity AS intensity
    FROM traffic_events t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
), grid AS (
    SELECT city, ord AS city_ord,
        unnest((SELECT list({'type': type, 'type_ord': ord}) FROM report_types), recursive := true)
    FROM report_cities
    WHERE city IN (SELECT city FROM traffic_events)
)
SELECT city, type,
    count(*) FILTER (NOT wet) AS no_weather_count,
    nullif(avg(severity) FILTER (NOT wet), 0) AS no_weather_avg,
    count(*) FILTER (wet) AS rain_count,
    nullif(avg(severity) FILTER (wet), 0) AS rain_avg,
    rain_avg - no_weather_avg AS severity_difference,
    row_number() OVER (ORDER BY city_ord, city, type_ord, type)::INT AS row_no
FROM grid
LEFT JOIN pairs USING (city, type)
GROUP BY city_ord, city, type_ord, type
