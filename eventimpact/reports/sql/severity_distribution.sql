SELECT severity, count(*) AS event_count, row_number() OVER (ORDER BY severity NULLS FIRST)::INT AS row_no
FROM traffic_events
GROUP BY severity
