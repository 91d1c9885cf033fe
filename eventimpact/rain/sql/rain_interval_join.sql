SELECT t.event_id, t.type, t.severity, t.start_time, t.end_time, t.city, t.state,
    coalesce(w.type, 'No Weather Event') AS weather_type,
    w.event_id AS weather_event_id,
    if(w.event_id IS NULL, NULL,
        CASE w.severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END) AS rain_code
FROM traffic_events t
LEFT JOIN weather_events w
    ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
