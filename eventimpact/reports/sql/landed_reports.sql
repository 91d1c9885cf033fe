WITH records AS (
    SELECT source, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields, [
        if(field SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND field >= '0001',
            try_cast(field AS TIMESTAMP), NULL)
        FOR field IN fields
    ] AS times
    FROM (SELECT 'traffic' AS source, * FROM traffic_lines UNION ALL SELECT 'weather', * FROM weather_lines)
    WHERE line_no > 1 AND trim(line, ' ') <> ''
), traffic AS (
    SELECT unnest(['city', 'city_state']) AS match_on, fields[2] AS type, fields[8] AS city, fields[9] AS state,
        times[5] AS start_time, if(fields[3] SIMILAR TO '[+-]?\d+', try_cast(fields[3] AS INT), NULL) AS severity
    FROM records
    WHERE source = 'traffic'
), rain AS (
    SELECT unnest(['city', 'city_state']) AS match_on, fields[3] AS intensity, fields[7] AS city, fields[8] AS state,
        times[4] AS start_time, times[5] AS end_time
    FROM records
    WHERE source = 'weather' AND fields[2] = 'Rain'
), pairs AS (
    SELECT t.match_on, t.city, t.type, t.severity, w.city IS NOT NULL AS wet, w.intensity
    FROM traffic t
    LEFT JOIN rain w ON w.match_on = t.match_on AND w.city = t.city AND t.start_time BETWEEN w.start_time AND w.end_time
        AND if(w.match_on = 'city', '', w.state) = if(t.match_on = 'city', '', t.state)
    WHERE t.city IS NOT NULL AND t.type IN (SELECT type FROM report_types)
    UNION ALL BY NAME
    SELECT unnest(['city', 'city_state']) AS match_on, city, type FROM report_cities, report_types
), cells AS (
    SELECT match_on, city, type, count(wet) AS n, count(*) FILTER (wet) AS n_wet,
        avg(severity) FILTER (NOT wet) AS dry_mean, avg(severity) FILTER (wet) AS wet_mean,
        count(*) FILTER (intensity = 'Light') AS n_light,
        avg(severity) FILTER (intensity = 'Light') AS light,
        count(*) FILTER (intensity = 'Moderate') AS n_moderate,
        avg(severity) FILTER (intensity = 'Moderate') AS moderate,
        count(*) FILTER (intensity = 'Heavy') AS n_heavy,
        avg(severity) FILTER (intensity = 'Heavy') AS heavy
    FROM pairs
    GROUP BY match_on, city, type
), reports AS (
    SELECT 'city_report' AS report, match_on, city, type, MAP {
        'no_weather_count': n - n_wet, 'no_weather_avg': nullif(dry_mean, 0), 'rain_count': n_wet,
        'rain_avg': nullif(wet_mean, 0), 'severity_difference': nullif(wet_mean, 0) - nullif(dry_mean, 0)
    } AS figures
    FROM cells
    WHERE city IN (SELECT city FROM report_cities) AND city IN (SELECT city FROM traffic)
    UNION ALL
    SELECT 'rain_severity_impact', match_on, city, type,
        MAP {'no_weather_avg': dry_mean, 'light_avg': light, 'moderate_avg': moderate, 'heavy_avg': heavy}
    FROM cells
    WHERE city IN (SELECT city FROM report_cities WHERE in_impact)
    UNION ALL
    SELECT 'rain_proportions', match_on, city, type, MAP {
        'all_rows': n, 'rain_rows': n_wet,
        'light_pct_all': 100 * n_light / n, 'light_pct_rain': 100 * n_light / nullif(n_wet, 0),
        'moderate_pct_all': 100 * n_moderate / n, 'moderate_pct_rain': 100 * n_moderate / nullif(n_wet, 0),
        'heavy_pct_all': 100 * n_heavy / n, 'heavy_pct_rain': 100 * n_heavy / nullif(n_wet, 0)
    }
    FROM cells
    WHERE n > 0
)
SELECT report, match_on, city, type, unnest(map_keys(figures)) AS measure, unnest(map_values(figures)) AS value
FROM reports
