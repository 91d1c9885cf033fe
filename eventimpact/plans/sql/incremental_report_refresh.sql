WITH current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), current_weather AS (
    FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), pairs AS (
    SELECT t.city, t.type, t.severity, w.event_id IS NOT NULL AS wet
    FROM current_traffic t
    LEFT JOIN current_weather w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
)
SELECT city, type,
    count(*) FILTER (NOT wet) AS no_weather_count,
    avg(severity) FILTER (NOT wet) AS no_weather_avg,
    count(*) FILTER (wet) AS rain_count,
    avg(severity) FILTER (wet) AS rain_avg
FROM pairs
WHERE city IS NOT NULL AND type IS NOT NULL
GROUP BY city, type
