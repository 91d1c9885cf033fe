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
), days AS (
    SELECT city, unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM traffic_events
    WHERE city IS NOT NULL
    GROUP BY city
), counted AS (
    SELECT d.city, midnight, count(t.event_id) AS event_count, count(*) FILTER (t.type = 'Accident') AS accidents
    FROM days d
    LEFT JOIN traffic_events t ON t.city = d.city AND t.start_time::DATE = midnight::DATE
    GROUP BY ALL
)
SELECT city, midnight::DATE AS event_date, event_count, accidents,
    coalesce((
        SELECT sum(epoch_us(least(midnight + INTERVAL 1 DAY, spell_end)) - epoch_us(greatest(midnight, spell_start)))
        FROM spells s
        WHERE s.city = c.city AND spell_start < midnight + INTERVAL 1 DAY AND midnight < spell_end
    ), 0) / 3600e6 AS rain_hours,
    avg(event_count) OVER (PARTITION BY city ORDER BY midnight ROWS 6 PRECEDING) AS events_7d_avg
FROM counted c
