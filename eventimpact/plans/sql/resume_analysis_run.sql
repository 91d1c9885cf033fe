WITH made AS (
    SELECT 'traffic_distribution_analysis' AS collection, 'traffic_types_distribution' AS analysis_type,
        count(*) AS events, 0 AS rain
    FROM traffic_events
    UNION ALL
    SELECT 'rain_proportion_analysis', 'rain_severity_proportion', 0, 0
    FROM report_cities
    UNION ALL
    SELECT 'traffic_weather_analysis', 'analyze_city', count(*),
        (SELECT count(*) FROM weather_events w WHERE w.type = 'Rain' AND w.city = t.city)
    FROM traffic_events t
    WHERE city IN (SELECT city FROM report_cities)
    GROUP BY city
), store AS (
    SELECT *, true AS is_new FROM made
    UNION ALL
    SELECT collection, analysis_type, 0, 0, false FROM stored_documents ANTI JOIN made USING (collection, analysis_type)
)
SELECT collection, analysis_type, count(*) FILTER (NOT is_new) AS kept_documents,
    count(*) FILTER (is_new) AS new_documents, sum(events)::BIGINT AS events_covered, sum(rain)::BIGINT AS rain_covered
FROM store
GROUP BY ALL
