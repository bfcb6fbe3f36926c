-- uses: column_similarity, dataset_similarity
SELECT request_id,
       if(search_type IN ('column_similarity', 'dataset_context'), search_type, 'pattern_discovery')
           AS search_type,
       coalesce(of_columns, []) AS of_columns, coalesce(of_datasets, []) AS of_datasets
FROM _requests
LEFT JOIN (SELECT request_id, list(m ORDER BY match_rank) AS of_columns
           FROM column_similarity m GROUP BY request_id) USING (request_id)
LEFT JOIN (SELECT request_id, list(m ORDER BY match_rank) AS of_datasets
           FROM dataset_similarity m GROUP BY request_id) USING (request_id)
