WITH current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM current_traffic t
)
SELECT event_id, city, type, wet, severity, count(*) OVER stratum / least(count(*) OVER stratum, 50) AS weight
FROM flagged
WINDOW stratum AS (PARTITION BY city, type, wet)
QUALIFY row_number() OVER (stratum ORDER BY sha256(event_id::VARCHAR)) <= 50
