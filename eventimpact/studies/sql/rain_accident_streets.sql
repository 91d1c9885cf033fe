WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), streets AS (
    SELECT city, street, count(*) AS accidents, count(*) FILTER (wet) AS wet_accidents
    FROM flagged
    WHERE type = 'Accident' AND city IS NOT NULL AND street IS NOT NULL
    GROUP BY ALL
)
SELECT city, street, row_number() OVER (PARTITION BY city ORDER BY wet_accidents DESC, street)::INT AS street_rank,
    accidents, wet_accidents, wet_accidents / accidents AS wet_share
FROM streets
WHERE wet_accidents > 0
QUALIFY street_rank <= 5
