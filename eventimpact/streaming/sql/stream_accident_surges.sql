WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), windowed AS (
    SELECT city, event_id, wet,
        time_bucket(INTERVAL 15 MINUTES, start_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM flagged
    WHERE type = 'Accident' AND city IS NOT NULL AND start_time IS NOT NULL
)
SELECT city, window_start, count(DISTINCT event_id) AS accidents, count(DISTINCT event_id) FILTER (wet) AS wet_accidents
FROM windowed
GROUP BY city, window_start
HAVING accidents >= 3
