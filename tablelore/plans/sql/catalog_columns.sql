-- uses: _catalog
SELECT table_id,
       arg_min(parent_table, ordinal_position) AS full_table_name,
       count(*)::INT AS columns_found,
       list({'ordinal_position': ordinal_position,
             'column_name': column_name,
             'data_type': coalesce(data_type, 'unknown'),
             'is_nullable': coalesce(is_nullable, 'YES'),
             'column_default': coalesce(column_default, ''),
             'column_comment': coalesce(column_comment, '')}
            ORDER BY ordinal_position) AS table_columns
FROM _catalog
GROUP BY table_id
