WITH conditioned AS (
    SELECT t.*, coalesce((
        SELECT ['Unknown', 'Light', 'Moderate', 'Heavy'][
            max(CASE w.severity WHEN 'Heavy' THEN 4 WHEN 'Moderate' THEN 3 WHEN 'Light' THEN 2 ELSE 1 END)]
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ), 'Dry') AS condition
    FROM traffic_events t
), cells AS (
    SELECT type, condition, severity, count(*) AS observed
    FROM conditioned
    WHERE type IS NOT NULL AND severity IS NOT NULL
    GROUP BY ALL
), expectations AS (
    SELECT type, condition, severity, c.n * s.n / t.n AS expected
    FROM (SELECT type, condition, sum(observed) AS n FROM cells GROUP BY ALL) c
    JOIN (SELECT type, severity, sum(observed) AS n FROM cells GROUP BY ALL) s USING (type)
    JOIN (SELECT type, sum(observed) AS n FROM cells GROUP BY ALL) t USING (type)
)
SELECT type, sum(observed)::BIGINT AS event_count,
    sum((coalesce(observed, 0) - expected) ** 2 / expected) AS chi_square,
    ((count(DISTINCT condition) - 1) * (count(DISTINCT severity) - 1))::INT AS dof,
    sqrt(chi_square / nullif(event_count * (least(count(DISTINCT condition), count(DISTINCT severity)) - 1), 0))
        AS cramers_v
FROM expectations
LEFT JOIN cells USING (type, condition, severity)
GROUP BY type
