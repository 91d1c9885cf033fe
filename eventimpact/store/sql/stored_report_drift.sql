WITH documents AS (
    SELECT doc_id, city, CASE WHEN json_valid(body) THEN body -> 'traffic_type_analysis' END AS types
    FROM stored_documents
    WHERE collection = 'traffic_weather_analysis' AND analysis_type = 'analyze_city' AND city IS NOT NULL
), differences AS (
    SELECT doc_id, city, key AS type, try_cast((value -> '$.severity_difference')::VARCHAR AS DOUBLE) AS difference
    FROM documents, LATERAL json_each(types)
    WHERE json_type(types) = 'OBJECT'
)
SELECT city, type, count(*) AS documents,
    arg_min(difference, doc_id) AS first_difference,
    arg_max(difference, doc_id) AS last_difference,
    min(difference) < 0 AND max(difference) > 0 AS sign_varies
FROM differences
WHERE difference IS NOT NULL
GROUP BY city, type
