WITH labelled AS (
    SELECT city, start_time, (
        SELECT bool_and(w.end_time > w.start_time + INTERVAL 24 HOUR)
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS only_stuck, (
        SELECT bool_or(w.start_time <= t.start_time) AND bool_or(w.end_time >= t.start_time)
        FROM weather_events w
        WHERE w.city = t.city AND w.start_time <= w.end_time
    ) AS observed
    FROM traffic_events t
    WHERE city IS NOT NULL
)
SELECT city, count(*) AS traffic_rows, count(only_stuck) AS wet_rows,
    count(*) FILTER (only_stuck) AS stuck_sensor_rows,
    count(*) FILTER (start_time IS NOT NULL AND observed IS NOT TRUE) AS unobserved_rows,
    count(*) FILTER (start_time IS NULL) AS undated_rows
FROM labelled
GROUP BY city
