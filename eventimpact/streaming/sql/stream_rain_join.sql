SELECT t.event_id, t.city, t.type, t.severity, t.start_time, w.event_id AS weather_event_id,
    CASE w.severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END AS rain_code
FROM traffic_events t
JOIN weather_events w ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
WHERE abs(epoch_us(t.reported_at) - epoch_us(t.start_time)) <= 24 * 3600e6
    AND abs(epoch_us(w.reported_at) - epoch_us(w.start_time)) <= 24 * 3600e6
