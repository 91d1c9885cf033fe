WITH spellings AS (
    SELECT city, count(*) FILTER (is_traffic) AS traffic_rows, count(*) FILTER (NOT is_traffic) AS weather_rows
    FROM (SELECT city, true AS is_traffic FROM traffic_events UNION ALL SELECT city, false FROM weather_events)
    WHERE city IS NOT NULL
    GROUP BY city
)
SELECT city, first(city) OVER (variants ORDER BY traffic_rows + weather_rows DESC, city) AS usual_city,
    traffic_rows, weather_rows
FROM spellings
WINDOW variants AS (PARTITION BY lower(trim(nfc_normalize(city), ' ')))
QUALIFY count(*) OVER variants > 1
