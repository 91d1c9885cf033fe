WITH current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
)
SELECT type, severity, count(*) AS event_count FROM current_traffic GROUP BY ALL
