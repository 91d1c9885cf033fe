SELECT event_id, severity, start_time, end_time, city, state,
    CASE severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END AS rain_code
FROM weather_events
WHERE type = 'Rain'
