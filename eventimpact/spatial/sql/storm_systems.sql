WITH RECURSIVE current_weather AS (
    FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), kept AS (
    SELECT *, floor(4 * lat) AS y, floor(4 * lng) AS x
    FROM current_weather
    WHERE type = 'Rain' AND end_time BETWEEN start_time AND start_time + INTERVAL 24 HOURS
        AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
), links AS MATERIALIZED (
    SELECT a.event_id AS a, b.event_id AS b
    FROM (SELECT *, x + unnest([-1, 0, 1]) AS beside FROM kept) a
    JOIN kept b ON b.x = a.beside AND abs(a.y - b.y) <= 1 AND a.start_time <= b.end_time AND b.start_time <= a.end_time
), reachable (event_id, root) AS (
    SELECT event_id, event_id FROM kept WHERE event_id NOT IN (SELECT b FROM links WHERE a < b)
    UNION
    SELECT b, root FROM reachable JOIN links ON a = event_id WHERE root < b
)
SELECT storm_id, min(start_time) AS storm_start, max(end_time) AS storm_end, count(*) AS rain_events,
    count(DISTINCT station_id) AS stations, count(DISTINCT city) AS cities
FROM kept
JOIN (SELECT event_id, min(root) AS storm_id FROM reachable GROUP BY event_id) USING (event_id)
GROUP BY storm_id
