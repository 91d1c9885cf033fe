SELECT type, count(*) AS event_count, row_number() OVER (ORDER BY count(*) DESC, type NULLS LAST)::INT AS row_no
FROM traffic_events
GROUP BY type
