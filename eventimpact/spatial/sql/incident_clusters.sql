WITH RECURSIVE current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), kept AS (
    FROM current_traffic
    WHERE city IS NOT NULL AND start_time IS NOT NULL
        AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
), links AS MATERIALIZED (
    SELECT a.event_id AS a, b.event_id AS b
    FROM kept a
    JOIN kept b ON b.city = a.city
        AND b.start_time BETWEEN a.start_time - INTERVAL 30 MINUTES AND a.start_time + INTERVAL 30 MINUTES
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))) <= 0.5
), reachable (event_id, root) AS (
    SELECT event_id, event_id FROM kept WHERE event_id NOT IN (SELECT b FROM links WHERE a < b)
    UNION
    SELECT b, root FROM reachable JOIN links ON a = event_id WHERE root < b
)
SELECT event_id, min(root) AS cluster_id, count(*) OVER (PARTITION BY min(root)) AS cluster_size
FROM reachable
GROUP BY event_id
