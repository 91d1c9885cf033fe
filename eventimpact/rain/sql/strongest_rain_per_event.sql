WITH current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), current_weather AS (
    FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), coded AS (
    SELECT *, CASE severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END AS rain_code
    FROM current_weather
)
SELECT t.event_id, t.type, t.severity, t.city,
    count(w.event_id) OVER (PARTITION BY t.event_id) AS matches, w.event_id AS weather_event_id, w.rain_code
FROM current_traffic t
LEFT JOIN coded w ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY w.rain_code DESC, w.start_time DESC, w.event_id) = 1
