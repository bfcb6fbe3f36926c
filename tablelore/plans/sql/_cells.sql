SELECT table_id, ordinal_position, column_name, row_id, cells[ordinal_position] AS cell_value
FROM schema_columns JOIN warehouse_rows USING (table_id)
