WITH reports AS (
    SELECT *, lag(start_time) OVER (PARTITION BY city, street ORDER BY start_time) AS previous
    FROM traffic_events
    WHERE type = 'Congestion' AND city IS NOT NULL AND street IS NOT NULL
        AND abs(epoch_us(reported_at) - epoch_us(start_time)) <= 24 * 3600e6
), numbered AS (
    SELECT *, count(*) FILTER (start_time > previous + INTERVAL 30 MINUTES)
        OVER (PARTITION BY city, street ORDER BY start_time) AS episode
    FROM reports
)
SELECT city, street, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS reports,
    max(severity) AS max_severity
FROM numbered
GROUP BY city, street, episode
