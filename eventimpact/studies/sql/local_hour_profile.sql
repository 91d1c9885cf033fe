WITH flagged AS (
    SELECT t.*, EXISTS (
        FROM weather_events w
        WHERE w.type = 'Rain' AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    ) AS wet
    FROM traffic_events t
), zones AS (
    -- ICU also knows Java's three-letter abbreviations, few of which are IANA names.
    SELECT name AS time_zone
    FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (NOT name SIMILAR TO '[A-Z]{3}'
        OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
), clocked AS (
    SELECT wet, severity, timezone(zones.time_zone, timezone('UTC', start_time)) AS wall_clock
    FROM flagged
    LEFT JOIN zones USING (time_zone)
)
SELECT isodow(wall_clock)::INT AS local_weekday, hour(wall_clock)::INT AS local_hour,
    count(*) FILTER (wet) AS wet_events, count(*) FILTER (NOT wet) AS dry_events,
    avg(severity) FILTER (wet) AS wet_avg, avg(severity) FILTER (NOT wet) AS dry_avg
FROM clocked
GROUP BY ALL
