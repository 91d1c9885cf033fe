WITH lines AS (
    SELECT *, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM (SELECT 'traffic' AS source, * FROM traffic_lines UNION ALL SELECT 'weather', * FROM weather_lines)
), records AS (
    FROM lines WHERE line_no > 1 AND trim(line, ' ') <> ''
), traffic AS (
    SELECT fields[2] AS type, fields[8] AS city,
        if(fields[5] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND fields[5] >= '0001',
            try_cast(fields[5] AS TIMESTAMP), NULL) AS start_time
    FROM records
    WHERE source = 'traffic'
), rain AS (
    SELECT fields[7] AS city,
        if(fields[4] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND fields[4] >= '0001',
            try_cast(fields[4] AS TIMESTAMP), NULL) AS start_time,
        if(fields[5] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND fields[5] >= '0001',
            try_cast(fields[5] AS TIMESTAMP), NULL) AS end_time
    FROM records
    WHERE source = 'weather' AND fields[2] = 'Rain'
), pairs AS (
    SELECT t.city, t.type, w.city IS NOT NULL AS wet
    FROM traffic t
    LEFT JOIN rain w ON w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
    WHERE t.type IN (SELECT type FROM report_types)
)
SELECT 'traffic_types_distribution' AS analysis_type, NULL::VARCHAR AS city, count(*) AS traffic_events,
    NULL::BIGINT AS weather_events, count(DISTINCT coalesce(type, 'None'))::INT AS type_entries,
    NULL::BIGINT AS rain_pairs, NULL::BIGINT AS dry_events
FROM traffic
UNION ALL
SELECT 'rain_severity_proportion', city, NULL, NULL,
    (SELECT count(DISTINCT type) FROM pairs WHERE city = c.city)::INT, NULL, NULL
FROM report_cities c
UNION ALL
SELECT 'analyze_city', city,
    (SELECT count(*) FROM traffic WHERE city = c.city),
    (SELECT count(*) FROM rain WHERE city = c.city),
    (SELECT count(*) FROM report_types)::INT,
    (SELECT count(*) FROM pairs WHERE city = c.city AND wet),
    (SELECT count(*) FROM pairs WHERE city = c.city AND NOT wet)
FROM report_cities c
WHERE city IN (SELECT city FROM traffic)
