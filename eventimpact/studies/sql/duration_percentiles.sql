WITH conditioned AS (
    SELECT t.*, coalesce((
        SELECT ['Unknown', 'Light', 'Moderate', 'Heavy'][
            max(CASE w.severity WHEN 'Heavy' THEN 4 WHEN 'Moderate' THEN 3 WHEN 'Light' THEN 2 ELSE 1 END)]
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ), 'Dry') AS condition
    FROM traffic_events t
)
SELECT type, condition, count(*) AS event_count,
    quantile_cont((epoch_us(end_time) - epoch_us(start_time)) / 60e6, 0.5) AS median_minutes,
    quantile_cont((epoch_us(end_time) - epoch_us(start_time)) / 60e6, 0.9) AS p90_minutes,
    avg(distance_mi) FILTER (isfinite(distance_mi)) AS avg_distance_mi
FROM conditioned
WHERE type IS NOT NULL AND start_time <= end_time
GROUP BY ALL
