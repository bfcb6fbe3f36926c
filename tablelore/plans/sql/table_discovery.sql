-- uses: sample_stats, _value_looks, query_terms
SELECT table_id, ordinal_position, column_name,
       if(total_samples > 0, 'success', 'schema_only') AS status,
       coalesce(data_type, 'unknown') AS data_type, total_samples::INT AS sample_size,
       null_percentage, if(total_samples > 0, distinct_values, NULL) AS distinct_values,
       sample_values, value_type,
       if(total_samples > 0, coalesce(meanings, 0), 0)::INT AS enriched_count,
       if(total_samples > 0, query_ready_terms, []) AS query_ready_terms
FROM schema_columns NATURAL JOIN sample_stats NATURAL JOIN query_terms
LEFT JOIN (FROM _value_looks WHERE scope = 'sample') USING (table_id, ordinal_position)
LEFT JOIN (SELECT table_id, ordinal_position, count(*) AS meanings FROM value_meaning GROUP BY ALL)
    USING (table_id, ordinal_position)
