WITH located AS (
    FROM weather_events WHERE city IS NOT NULL AND state IS NOT NULL AND station_id IS NOT NULL
), rain AS (
    FROM located WHERE type = 'Rain' AND start_time < end_time
), stations AS (
    SELECT DISTINCT city, state, station_id FROM located
), stretches AS (
    SELECT city, state, since,
        epoch_us(lead(since) OVER (PARTITION BY city, state ORDER BY since)) - epoch_us(since) AS micros
    FROM (SELECT city, state, start_time AS since FROM rain UNION SELECT city, state, end_time FROM rain)
), wet AS (
    SELECT s.city, s.state, s.micros, list(r.station_id) AS raining
    FROM stretches s
    JOIN rain r ON r.city = s.city AND r.state = s.state AND r.start_time <= s.since AND s.since < r.end_time
    GROUP BY s.city, s.state, s.since, s.micros
), pairs AS (
    SELECT a.city, a.state, a.station_id AS station_a, b.station_id AS station_b,
        sum(if(a.station_id IN raining AND b.station_id IN raining, micros, 0)) / 3600e6 AS both_hours,
        sum(if(a.station_id IN raining AND b.station_id NOT IN raining, micros, 0)) / 3600e6 AS only_a_hours,
        sum(if(a.station_id NOT IN raining AND b.station_id IN raining, micros, 0)) / 3600e6 AS only_b_hours
    FROM stations a
    JOIN stations b ON b.city = a.city AND b.state = a.state AND a.station_id < b.station_id
    LEFT JOIN wet w ON w.city = a.city AND w.state = a.state
    GROUP BY ALL
)
SELECT *, both_hours / nullif(both_hours + only_a_hours + only_b_hours, 0) AS agreement
FROM pairs
