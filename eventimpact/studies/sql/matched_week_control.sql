WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), cases AS (
    SELECT type, wet, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city
            AND t.start_time - INTERVAL 168 HOURS BETWEEN w.start_time AND w.end_time
    ) AS control_wet
    FROM flagged t
    WHERE type IS NOT NULL
        AND start_time - INTERVAL 168 HOURS >= (SELECT min(w.start_time) FROM weather_events w WHERE w.city = t.city)
)
SELECT type,
    count(*) FILTER (wet AND control_wet) AS both_wet,
    count(*) FILTER (wet AND NOT control_wet) AS event_only,
    count(*) FILTER (NOT wet AND control_wet) AS control_only,
    count(*) FILTER (NOT wet AND NOT control_wet) AS neither,
    event_only / nullif(control_only, 0) AS odds_ratio
FROM cases
GROUP BY type
