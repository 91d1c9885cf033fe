WITH current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), lasting AS (
    FROM current_traffic WHERE city IS NOT NULL AND start_time < end_time
), moments AS (
    SELECT m.city, count(*) AS peak_events, m.start_time AS peak_time
    FROM (SELECT DISTINCT city, start_time FROM lasting) m
    JOIN lasting e ON e.city = m.city AND e.start_time <= m.start_time AND m.start_time < e.end_time
    GROUP BY ALL
), peaks AS (
    FROM moments QUALIFY row_number() OVER (PARTITION BY city ORDER BY peak_events DESC, peak_time) = 1
)
SELECT p.*, EXISTS (
    FROM weather_events w
    WHERE w.type = 'Rain' AND w.city = p.city AND peak_time BETWEEN w.start_time AND w.end_time
) AS raining
FROM peaks p
