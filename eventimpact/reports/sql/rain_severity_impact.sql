WITH pairs AS (
    SELECT t.city, t.type, t.severity, w.event_id IS NOT NULL AS wet, w.severity AS intensity
    FROM traffic_events t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
), grid AS (
    SELECT city, unnest((SELECT list(type) FROM report_types)) AS type FROM report_cities WHERE in_impact
)
SELECT city, type,
    avg(severity) FILTER (NOT wet) AS no_weather_avg,
    avg(severity) FILTER (intensity = 'Light') AS light_avg,
    avg(severity) FILTER (intensity = 'Moderate') AS moderate_avg,
    avg(severity) FILTER (intensity = 'Heavy') AS heavy_avg
FROM grid
LEFT JOIN pairs USING (city, type)
GROUP BY ALL
