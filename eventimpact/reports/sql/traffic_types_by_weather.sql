SELECT t.city, t.type, coalesce(w.type, 'No Weather Event') AS weather_type,
    count(*) AS joined_rows, avg(t.severity) AS avg_severity
FROM traffic_events t
LEFT JOIN weather_events w
    ON w.type IS NOT NULL AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
WHERE t.city IS NOT NULL AND t.type IS NOT NULL
GROUP BY ALL
