SELECT city, count(*) AS traffic_events,
    (SELECT count(*) FROM weather_events w WHERE w.type = 'Rain' AND w.city = t.city) AS weather_events,
    row_number() OVER (ORDER BY count(*) DESC, city)::INT AS row_no
FROM traffic_events t
WHERE city IS NOT NULL
GROUP BY city
