WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), used AS (
    SELECT *,
        avg(severity) FILTER (wet) OVER same_type - avg(severity) FILTER (NOT wet) OVER same_type AS own_difference
    FROM flagged
    WHERE city IS NOT NULL AND type IS NOT NULL AND severity IS NOT NULL
    WINDOW same_type AS (PARTITION BY city, type)
    QUALIFY own_difference IS NOT NULL
)
SELECT city, count(DISTINCT type)::INT AS types_used,
    avg(severity) FILTER (wet) - avg(severity) FILTER (NOT wet) AS crude_difference,
    avg(own_difference) AS adjusted_difference
FROM used
GROUP BY city
