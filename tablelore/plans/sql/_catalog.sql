SELECT *, table_schema || '.' || table_name AS parent_table FROM schema_columns
