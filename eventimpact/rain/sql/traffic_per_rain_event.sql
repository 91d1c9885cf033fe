WITH current_weather AS (
    FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
)
SELECT w.event_id AS weather_event_id, w.city, w.severity AS rain_severity, count(t.event_id) AS traffic_rows,
    count(*) FILTER (t.type = 'Accident') AS accidents, avg(t.severity) AS avg_severity
FROM current_weather w
LEFT JOIN traffic_events t ON w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
WHERE w.type = 'Rain'
GROUP BY ALL
