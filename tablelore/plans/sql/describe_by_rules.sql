-- uses: _catalog, readable_names, semantic_type, pk_candidates
SELECT table_id, ordinal_position, column_name, parent_table,
       coalesce(data_type, 'string') AS data_type, readable_name AS business_name,
       coalesce(nullif(column_comment, ''), readable_name) AS description,
       semantic_type.semantic_type,
       coalesce(if(len(leaders) <= 20, leaders, leaders[:10]), []) AS sample_values,
       is_preferred IS TRUE AS is_primary_key
FROM _catalog NATURAL JOIN readable_names NATURAL JOIN semantic_type
LEFT JOIN pk_candidates USING (table_id, ordinal_position, column_name)
LEFT JOIN (SELECT table_id, ordinal_position, list(cell_value ORDER BY value_rank) AS leaders
           FROM frequent_values WHERE cell_value <> '' GROUP BY ALL)
    USING (table_id, ordinal_position)
