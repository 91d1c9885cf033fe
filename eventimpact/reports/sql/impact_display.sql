WITH pairs AS (
    SELECT t.city, t.type, t.severity, w.event_id IS NOT NULL AS wet, w.severity AS intensity
    FROM traffic_events t
    LEFT JOIN weather_events w
        ON w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
), grid AS (
    SELECT city, unnest((SELECT list(type) FROM report_types)) AS type FROM report_cities WHERE in_impact
), means AS (
    -- In thousandths, where a true half is exact as a double.
    SELECT city, type, [
        avg(1000::BIGINT * severity) FILTER (NOT wet),
        avg(1000::BIGINT * severity) FILTER (intensity = 'Light'),
        avg(1000::BIGINT * severity) FILTER (intensity = 'Moderate'),
        avg(1000::BIGINT * severity) FILTER (intensity = 'Heavy')
    ] AS thousandths
    FROM grid
    LEFT JOIN pairs USING (city, type)
    GROUP BY city, type
)
SELECT city, type, rpad(type, greatest(length(type), 20)::INT, ' ') || ' ' || array_to_string([
    printf('%-12s', coalesce(printf('%.3f', round_even(mean, 0)::BIGINT / 1000), 'No data')) FOR mean IN thousandths
], ' ') AS line
FROM means
