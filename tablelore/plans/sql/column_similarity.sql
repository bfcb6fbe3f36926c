-- uses: _similarities
SELECT request_id, match_rank, object_id, round(similarity, 3)::DOUBLE AS similarity_score,
       coalesce(column_name, '') AS column_name, coalesce(business_name, '') AS business_name,
       coalesce(description, '') AS description, coalesce(semantic_type, '') AS semantic_type,
       coalesce(data_type, '') AS data_type, coalesce(sql_usage_pattern, '') AS sql_pattern,
       coalesce(sample_values, []) AS sample_values
FROM _similarities JOIN _requests USING (request_id) JOIN stored_columns USING (object_id)
WHERE kind = 'column' AND match_rank <= 8 AND similarity > 0.6
  AND search_type IS DISTINCT FROM 'dataset_context'
