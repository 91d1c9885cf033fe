WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
)
SELECT city, street, count(*) AS wet_events, (sum(count(*)) OVER ())::BIGINT AS total_wet_events
FROM flagged
WHERE wet AND street IS NOT NULL
GROUP BY city, street
QUALIFY wet_events * 1000 >= total_wet_events
