WITH reached AS (
    SELECT *, max(end_time) OVER (
        PARTITION BY city ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM weather_events
    WHERE type = 'Rain' AND city IS NOT NULL AND start_time <= end_time
), numbered AS (
    SELECT *, count(*) FILTER (reach IS NULL OR reach < start_time)
        OVER (PARTITION BY city ORDER BY start_time) AS spell
    FROM reached
), spells AS (
    SELECT city, min(start_time) AS spell_start, max(end_time) AS spell_end
    FROM numbered
    GROUP BY city, spell
), offsets AS (
    SELECT type, severity, floor((epoch_us(start_time) - epoch_us(spell_start)) / 3600e6)::INT AS hour_offset
    FROM traffic_events
    JOIN spells USING (city)
    WHERE start_time BETWEEN spell_start - INTERVAL 6 HOURS AND spell_start + INTERVAL 6 HOURS
), grid AS (
    SELECT type, unnest(range(-6, 6))::INT AS hour_offset FROM report_types
)
SELECT type, hour_offset, count(offsets.type) AS event_count, avg(severity) AS avg_severity
FROM grid
LEFT JOIN offsets USING (type, hour_offset)
GROUP BY ALL
