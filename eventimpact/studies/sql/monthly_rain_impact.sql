WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), months AS (
    SELECT city, date_trunc('month', start_time)::DATE AS month_start,
        count(*) FILTER (wet) AS wet_events, count(*) FILTER (NOT wet) AS dry_events,
        avg(severity) FILTER (wet) AS wet_avg, avg(severity) FILTER (NOT wet) AS dry_avg,
        wet_avg - dry_avg AS difference
    FROM flagged
    WHERE city IS NOT NULL AND start_time IS NOT NULL
    GROUP BY city, month_start
)
SELECT m.*, p.difference AS previous_difference
FROM months m
LEFT JOIN months p ON p.city = m.city AND p.month_start + INTERVAL 1 MONTH = m.month_start
