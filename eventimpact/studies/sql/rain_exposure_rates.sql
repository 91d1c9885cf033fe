WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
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
), observed AS (
    SELECT city, min(start_time) AS opens, max(start_time) AS closes FROM traffic_events GROUP BY city
), exposure AS (
    SELECT city, epoch_us(closes) - epoch_us(opens) AS micros, coalesce((
        SELECT sum(epoch_us(least(closes, spell_end)) - epoch_us(greatest(opens, spell_start)))
        FROM spells s
        WHERE s.city = o.city AND spell_start < closes AND opens < spell_end
    ), 0) AS rain_micros
    FROM observed o
)
SELECT city, type, rain_micros / 3600e6 AS rain_hours, (micros - rain_micros) / 3600e6 AS dry_hours,
    count(*) FILTER (wet) AS wet_events, count(*) FILTER (NOT wet) AS dry_events,
    (wet_events / nullif(rain_hours, 0)) / (nullif(dry_events, 0) / nullif(dry_hours, 0)) AS rate_ratio
FROM flagged
JOIN exposure USING (city)
WHERE start_time IS NOT NULL AND type IN (SELECT type FROM report_types)
GROUP BY city, type, micros, rain_micros
