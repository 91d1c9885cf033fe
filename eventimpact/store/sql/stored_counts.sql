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
SELECT label, count(*) AS documents FROM accepted GROUP BY label
UNION ALL
SELECT 'total', count(*) FROM accepted
