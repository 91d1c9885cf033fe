WITH pairs AS (
    SELECT t.city, t.type, t.severity, w.event_id IS NOT NULL AS wet, w.severity AS intensity
    FROM traffic_events t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
)
SELECT city, type,
    nullif(avg(severity) FILTER (wet), 0) - nullif(avg(severity) FILTER (NOT wet), 0) AS severity_difference,
    CASE WHEN severity_difference > 1e-1 THEN 'up' WHEN severity_difference < -1e-1 THEN 'down' ELSE '' END AS direction
FROM pairs
WHERE city IS NOT NULL AND type IN (SELECT type FROM report_types)
GROUP BY city, type
