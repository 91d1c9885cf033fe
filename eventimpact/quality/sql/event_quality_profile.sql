WITH reports AS (
    SELECT 'traffic' AS source, event_id, reported_at, type, city, state, start_time, end_time,
        severity IS NULL OR severity NOT BETWEEN 0 AND 4 AS is_odd
    FROM traffic_events
    UNION ALL
    SELECT 'weather', event_id, reported_at, type, city, state, start_time, end_time,
        type = 'Rain' AND coalesce(severity NOT IN ('Light', 'Moderate', 'Heavy'), true)
    FROM weather_events
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, event_id, reported_at) > 1 AS is_copy,
        reported_at < max(reported_at) OVER (PARTITION BY source, event_id) AS is_superseded
    FROM reports
), counts AS (
    SELECT source, count(event_id) AS total_rows,
        total_rows - count(type) AS null_type,
        total_rows - count(city) AS null_city,
        total_rows - count(state) AS null_state,
        total_rows - count(start_time) AS null_start,
        total_rows - count(end_time) AS null_end,
        count(*) FILTER (end_time < start_time) AS inverted,
        count(*) FILTER (is_odd) AS odd_severity,
        count(*) FILTER (reported_at > start_time + INTERVAL 24 HOURS) AS late,
        count(*) FILTER (is_copy) AS copy,
        count(*) FILTER (is_superseded) AS superseded
    FROM (VALUES ('traffic'), ('weather')) sources (source)
    LEFT JOIN ranked USING (source)
    GROUP BY source
)
SELECT source, rule, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source, total_rows)) INTO NAME rule VALUE bad_rows)
