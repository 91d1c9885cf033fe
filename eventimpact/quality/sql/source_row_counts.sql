SELECT 'traffic' AS source, count(DISTINCT file_name) AS files,
    count(*) FILTER (line_no > 1 AND trim(line, ' ') <> '') AS records, format('{:,}', records) AS records_text
FROM traffic_lines
UNION ALL
SELECT 'weather' AS source, count(DISTINCT file_name) AS files,
    count(*) FILTER (line_no > 1 AND trim(line, ' ') <> '') AS records, format('{:,}', records) AS records_text
FROM weather_lines
