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
    SELECT city, min(start_time) AS spell_start, max(end_time) AS spell_end, count(*) AS reports,
        max(CASE severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END) AS peak_code
    FROM numbered
    GROUP BY city, spell
)
SELECT *,
    (epoch_us(spell_start) - epoch_us(lag(spell_end) OVER (PARTITION BY city ORDER BY spell_start))) / 1e6
        AS dry_seconds_before
FROM spells
