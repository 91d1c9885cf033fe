WITH lines AS (
    SELECT *, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM (SELECT 'traffic' AS source, * FROM traffic_lines UNION ALL SELECT 'weather', * FROM weather_lines)
), cells AS (
    SELECT source, file_name, line_no, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS text
    FROM lines
    WHERE line_no = 1 OR trim(line, ' ') <> ''
), headers AS (
    SELECT source, file_name, column_no, coalesce(text, '') AS column_name FROM cells WHERE line_no = 1
), inferred AS (
    SELECT source, file_name, column_no, CASE
        WHEN bool_and(if(text SIMILAR TO '[+-]?\d+', try_cast(text AS INT), NULL) IS NOT NULL) THEN 'int'
        WHEN bool_and(if(text SIMILAR TO '[+-]?\d+', try_cast(text AS BIGINT), NULL) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
        WHEN bool_and(text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND text >= '0001'
            AND try_cast(text AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
    END AS type
    FROM cells
    SEMI JOIN headers USING (source, file_name, column_no)
    WHERE line_no > 1 AND text IS NOT NULL
    GROUP BY source, column_no, ROLLUP (file_name)
)
SELECT h.*, coalesce(f.type, 'string') AS file_type, coalesce(s.type, 'string') AS source_type
FROM headers h
LEFT JOIN inferred f ON f.source = h.source AND f.column_no = h.column_no AND f.file_name = h.file_name
LEFT JOIN inferred s ON s.source = h.source AND s.column_no = h.column_no AND s.file_name IS NULL
