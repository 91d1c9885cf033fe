WITH records AS (
    SELECT [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM weather_lines
    WHERE line_no > 1 AND trim(line, ' ') <> ''
)
SELECT fields[2] AS type,
    fields[3] AS severity,
    if(fields[4] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND fields[4] >= '0001',
        try_cast(fields[4] AS TIMESTAMP), NULL) AS start_time,
    if(fields[5] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND fields[5] >= '0001',
        try_cast(fields[5] AS TIMESTAMP), NULL) AS end_time,
    fields[7] AS city,
    fields[8] AS state
FROM records
