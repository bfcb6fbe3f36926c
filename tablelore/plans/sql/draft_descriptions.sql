-- uses: _current_tables
SELECT table_id, table_name, full_table_name, description,
       description <> '' AS has_table_comment, columns_count,
       coalesce(list_concat(
           [{'column_name': c.col_name, 'data_type': c.col_type,
             'description': coalesce(c.col_comment, ''), 'is_partition': false}
            FOR c IN table_columns IF c IS NOT NULL],
           [{'column_name': c.col_name, 'data_type': c.col_type,
             'description': coalesce(c.col_comment, ''), 'is_partition': true}
            FOR c IN partition_keys IF c IS NOT NULL]), []) AS draft_columns
FROM _current_tables
