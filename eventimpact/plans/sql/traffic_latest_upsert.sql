SELECT event_id, type, severity, start_time, end_time, city, nullif(state, '') AS state, reported_at
FROM traffic_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
