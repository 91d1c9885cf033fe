SELECT DISTINCT event_id, reported_at, type, city, start_time, CASE
    WHEN start_time IS NULL THEN 'undated'
    WHEN reported_at > start_time + INTERVAL 24 HOURS THEN 'late'
    ELSE 'on_time'
END AS route
FROM traffic_events
