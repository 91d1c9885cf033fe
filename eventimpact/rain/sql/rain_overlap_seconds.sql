WITH current_traffic AS (
    FROM traffic_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1
), reached AS (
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
)
SELECT event_id, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds, coalesce((
    SELECT sum(epoch_us(least(t.end_time, spell_end)) - epoch_us(greatest(t.start_time, spell_start)))
    FROM spells s
    WHERE s.city = t.city AND spell_start < t.end_time AND t.start_time < spell_end
), 0) / 1e6 AS rain_seconds
FROM current_traffic t
WHERE start_time <= end_time
