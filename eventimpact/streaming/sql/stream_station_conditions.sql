SELECT station_id, event_id, type, severity, start_time, end_time,
    max(end_time) FILTER (type = 'Rain' AND start_time <= end_time) OVER (PARTITION BY station_id) AS last_rain_end
FROM weather_events
WHERE station_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY start_time DESC, reported_at DESC, event_id DESC) = 1
