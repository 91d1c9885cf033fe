SELECT collection, count(*) AS documents, list_sort(list_distinct(list(analysis_type))) AS analysis_types,
    max(analysis_timestamp) AS newest
FROM stored_documents
GROUP BY collection
