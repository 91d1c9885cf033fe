WITH reported AS (
    SELECT t.city, t.type,
        nullif(avg(t.severity) FILTER (w.event_id IS NOT NULL), 0)
            - nullif(avg(t.severity) FILTER (w.event_id IS NULL), 0) AS reported_difference
    FROM traffic_events t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    WHERE t.city IS NOT NULL AND t.type IN (SELECT type FROM report_types)
    GROUP BY ALL
), current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), current_weather AS (
    FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), flagged AS (
    SELECT *, EXISTS (
        FROM current_weather w
        WHERE w.type = 'Rain' AND w.city = t.city AND w.state = t.state
            AND t.start_time BETWEEN w.start_time AND w.end_time
            AND w.end_time <= w.start_time + INTERVAL 24 HOUR
    ) AS wet
    FROM current_traffic t
), strictly AS (
    SELECT city, type,
        nullif(avg(severity) FILTER (wet), 0) - nullif(avg(severity) FILTER (NOT wet), 0) AS strict_difference
    FROM flagged
    GROUP BY ALL
)
SELECT city, type, reported_difference, strict_difference,
    sign(reported_difference) * (abs(reported_difference) > 0.1::DOUBLE)::INT
        = sign(strict_difference) * (abs(strict_difference) > 0.1::DOUBLE)::INT AS direction_holds
FROM reported
LEFT JOIN strictly USING (city, type)
