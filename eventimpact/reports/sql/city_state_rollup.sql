WITH pairs AS (
    SELECT t.state, t.city, t.type, t.severity, w.event_id IS NOT NULL AS wet
    FROM traffic_events t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
        AND w.state = t.state
    WHERE t.city IS NOT NULL AND t.state IS NOT NULL AND t.type IN (SELECT type FROM report_types)
)
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level, state, city, type,
    count(*) FILTER (NOT wet) AS no_weather_count,
    avg(severity) FILTER (NOT wet) AS no_weather_avg,
    count(*) FILTER (wet) AS rain_count,
    avg(severity) FILTER (wet) AS rain_avg,
    rain_avg - no_weather_avg AS severity_difference
FROM pairs
GROUP BY type, ROLLUP (state, city)
