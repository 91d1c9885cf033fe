WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), moments AS (
    SELECT city, type, count(*) FILTER (wet) AS wet_n, count(*) FILTER (NOT wet) AS dry_n,
        avg(severity) FILTER (wet) - avg(severity) FILTER (NOT wet) AS difference,
        round(var_samp(severity) FILTER (wet), 14) / wet_n AS a,
        round(var_samp(severity) FILTER (NOT wet), 14) / dry_n AS b
    FROM flagged
    WHERE city IS NOT NULL AND type IS NOT NULL AND severity IS NOT NULL
    GROUP BY city, type
    HAVING wet_n >= 2 AND dry_n >= 2
)
SELECT city, type, wet_n, dry_n, difference, sqrt(a + b) AS std_error, difference / nullif(std_error, 0) AS t_value,
    (a + b) ** 2 / nullif(a * a / (wet_n - 1) + b * b / (dry_n - 1), 0) AS dof
FROM moments
