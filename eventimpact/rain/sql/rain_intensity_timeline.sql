WITH rain AS (
    SELECT city, start_time, end_time,
        CASE severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END AS rain_code
    FROM weather_events
    WHERE type = 'Rain' AND city IS NOT NULL AND start_time < end_time
), slices AS (
    SELECT city, edge AS from_time, lead(edge) OVER (PARTITION BY city ORDER BY edge) AS to_time
    FROM (SELECT city, start_time AS edge FROM rain UNION SELECT city, end_time FROM rain)
), coded AS (
    SELECT s.city, from_time, to_time, max(rain_code) AS rain_code
    FROM slices s
    LEFT JOIN rain r ON r.city = s.city AND r.start_time <= from_time AND from_time < r.end_time
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY from_time)
        - row_number() OVER (PARTITION BY city, rain_code ORDER BY from_time) AS island
    FROM coded
)
SELECT city, min(from_time) AS from_time, max(to_time) AS to_time, rain_code
FROM islands
WHERE rain_code IS NOT NULL
GROUP BY city, rain_code, island
