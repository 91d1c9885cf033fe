WITH rain AS (
    SELECT DISTINCT city, start_time, end_time
    FROM weather_events
    WHERE type = 'Rain' AND city IS NOT NULL AND start_time <= end_time
), onsets AS (
    SELECT DISTINCT city, start_time AS onset,
        (SELECT max(e.end_time) FROM rain e WHERE e.city = r.city AND e.start_time < r.start_time) AS last_end
    FROM rain r
), spells AS (
    SELECT o.city, onset, max(r.end_time) AS spell_end, (epoch_us(onset) - epoch_us(last_end)) / 86400e6 AS dry_days
    FROM rain r
    ASOF JOIN (FROM onsets WHERE last_end < onset) o ON o.city = r.city AND r.start_time >= o.onset
    GROUP BY o.city, onset, last_end
), counted AS (
    SELECT s.*, count(t.event_id) AS events, count(*) FILTER (t.type = 'Accident') AS accidents,
        count(t.severity) AS rated, sum(t.severity) AS severity
    FROM spells s
    LEFT JOIN traffic_events t ON t.city = s.city AND t.start_time BETWEEN s.onset AND s.spell_end
    GROUP BY ALL
)
SELECT city,
    CASE WHEN dry_days >= 7 THEN 7 WHEN dry_days >= 3 THEN 3 WHEN dry_days >= 1 THEN 1 ELSE 0 END AS min_dry_days,
    count(*) AS spells,
    sum(epoch_us(spell_end) - epoch_us(onset)) / 3600e6 AS rain_hours,
    sum(events)::BIGINT AS traffic_rows,
    sum(accidents) / nullif(rain_hours, 0) AS accidents_per_hour,
    sum(severity) / nullif(sum(rated), 0) AS avg_severity
FROM counted
GROUP BY 1, 2
