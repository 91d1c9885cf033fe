WITH lines AS (
    SELECT *, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM (SELECT 'traffic' AS source, * FROM traffic_lines UNION ALL SELECT 'weather', * FROM weather_lines)
), named AS (
    SELECT *, source = 'traffic' AS is_traffic, fields[2] AS type, fields[3] AS severity,
        fields[if(is_traffic, 5, 4)] AS began, fields[if(is_traffic, 6, 5)] AS ended,
        fields[if(is_traffic, 8, 7)] AS city
    FROM lines
    WHERE line_no > 1 AND trim(line, ' ') <> ''
)
SELECT source, line_id, file_name, line_no, CASE
    WHEN NOT (line || ',') SIMILAR TO '(("([^"]|"")*"|[^",]*),)+'
        OR len(fields) <> if(is_traffic, 9, 8) THEN 'bad_shape'
    WHEN is_traffic AND severity IS NOT NULL
        AND if(severity SIMILAR TO '[+-]?\d+', try_cast(severity AS INT), NULL) IS NULL THEN 'bad_severity'
    WHEN len([
        text FOR text IN [began, ended]
        IF text IS NOT NULL AND NOT (text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND text >= '0001'
            AND try_cast(text AS TIMESTAMP) IS NOT NULL)
    ]) > 0 THEN 'bad_time'
    WHEN type IS NULL OR city IS NULL OR began IS NULL OR (ended IS NULL AND NOT is_traffic) THEN 'missing_value'
    WHEN ended < began THEN 'inverted'
END AS reason, line
FROM named
WHERE reason IS NOT NULL
