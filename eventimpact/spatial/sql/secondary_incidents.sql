WITH current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), kept AS (
    FROM current_traffic
    WHERE city IS NOT NULL AND start_time IS NOT NULL
        AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
), flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM kept t
), followers AS (
    SELECT a.event_id, b.type AS follower_type
    FROM kept a
    JOIN kept b
        ON b.city = a.city AND b.start_time > a.start_time AND b.start_time <= a.start_time + INTERVAL 30 MINUTES
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))) <= 0.5
)
SELECT event_id, wet, count(followers.event_id) AS followers,
    count(*) FILTER (follower_type = 'Accident') AS follower_accidents
FROM flagged
LEFT JOIN followers USING (event_id)
WHERE type = 'Accident'
GROUP BY ALL
