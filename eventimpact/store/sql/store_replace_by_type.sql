WITH routes (analysis_type, collection, label) AS (
    VALUES ('analyze_city', 'traffic_weather_analysis', 'city_analysis'),
        ('traffic_types_distribution', 'traffic_distribution_analysis', 'distribution_analysis'),
        ('traffic_types_by_weather', 'weather_impact_analysis', 'weather_impact_analysis'),
        ('rain_severity_proportion', 'rain_proportion_analysis', 'rain_proportion_analysis')
), accepted AS (
    FROM incoming_documents
    JOIN routes USING (analysis_type)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END
)
SELECT 'stored' AS origin, doc_id, collection, analysis_type, city, analysis_timestamp, body
FROM stored_documents
ANTI JOIN accepted USING (collection, analysis_type)
UNION ALL
SELECT 'incoming', doc_id, collection, analysis_type, city, analysis_timestamp, body
FROM accepted
