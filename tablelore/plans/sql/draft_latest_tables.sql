-- uses: _current_tables
SELECT database_name, table_id, full_table_name, changed_at, columns_count,
       description <> '' AS has_table_comment
FROM _current_tables
QUALIFY row_number() OVER (
    PARTITION BY database_name ORDER BY changed_at DESC, table_name, table_id) = 1
