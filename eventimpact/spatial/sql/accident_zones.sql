WITH RECURSIVE flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), dense AS MATERIALIZED (
    SELECT floor(100 * lat)::INT AS y, floor(100 * lng)::INT AS x, count(*) AS n, count(*) FILTER (wet) AS wet_n
    FROM flagged
    WHERE type = 'Accident' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
    GROUP BY y, x
    HAVING n >= 3
), reachable (y, x, root) AS (
    SELECT y, x, [y, x] FROM dense
    UNION
    SELECT d.y, d.x, root
    FROM reachable r
    JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
    WHERE root < [d.y, d.x]
)
SELECT root[1] AS zone_y, root[2] AS zone_x, count(*) AS cells, sum(n)::BIGINT AS accidents,
    sum(wet_n)::BIGINT AS wet_accidents
FROM dense
JOIN (SELECT y, x, min(root) AS root FROM reachable GROUP BY y, x) USING (y, x)
GROUP BY root
