WITH documents AS (
    SELECT doc_id, city, CASE WHEN json_valid(body) THEN body -> 'traffic_type_analysis' END AS types
    FROM stored_documents
    WHERE collection = 'traffic_weather_analysis' AND analysis_type = 'analyze_city'
)
-- As text a JSON string keeps its quotes, so only numbers survive the casts.
SELECT doc_id, key AS type, city,
    try_cast((value -> '$.no_weather.avg_severity')::VARCHAR AS DOUBLE) AS no_weather_avg,
    try_cast((value -> '$.no_weather.count')::VARCHAR AS BIGINT) AS no_weather_count,
    try_cast((value -> '$.rain.avg_severity')::VARCHAR AS DOUBLE) AS rain_avg,
    try_cast((value -> '$.rain.count')::VARCHAR AS BIGINT) AS rain_count,
    try_cast((value -> '$.severity_difference')::VARCHAR AS DOUBLE) AS severity_difference
FROM documents, LATERAL json_each(types)
WHERE json_type(types) = 'OBJECT'
