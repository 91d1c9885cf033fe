WITH pairs AS (
    SELECT t.city, t.type, t.severity, w.event_id IS NOT NULL AS wet, w.severity AS intensity
    FROM traffic_events t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
)
SELECT city, type, count(*) AS all_rows, count(*) FILTER (wet) AS rain_rows,
    100 * count(*) FILTER (intensity = 'Light') / all_rows AS light_pct_all,
    100 * count(*) FILTER (intensity = 'Moderate') / all_rows AS moderate_pct_all,
    100 * count(*) FILTER (intensity = 'Heavy') / all_rows AS heavy_pct_all,
    100 * count(*) FILTER (intensity = 'Light') / nullif(rain_rows, 0) AS light_pct_rain,
    100 * count(*) FILTER (intensity = 'Moderate') / nullif(rain_rows, 0) AS moderate_pct_rain,
    100 * count(*) FILTER (intensity = 'Heavy') / nullif(rain_rows, 0) AS heavy_pct_rain
FROM pairs
WHERE city IS NOT NULL AND type IN (SELECT type FROM report_types)
GROUP BY city, type
