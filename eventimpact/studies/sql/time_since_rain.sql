WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), rain_ends AS (
    SELECT city, end_time AS stopped FROM weather_events WHERE type = 'Rain' AND start_time <= end_time
)
SELECT t.city, type, CASE
    WHEN wet THEN 'raining'
    WHEN stopped IS NULL THEN 'no_earlier_rain'
    WHEN start_time <= stopped + INTERVAL 1 HOUR THEN 'within_1h'
    WHEN start_time <= stopped + INTERVAL 6 HOURS THEN 'within_6h'
    WHEN start_time <= stopped + INTERVAL 24 HOURS THEN 'within_24h'
    ELSE 'over_24h'
END AS phase, count(*) AS event_count, avg(severity) AS avg_severity
FROM flagged t
ASOF LEFT JOIN rain_ends r ON r.city = t.city AND t.start_time > r.stopped
WHERE t.city IS NOT NULL AND type IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
