-- uses: _newest_columns, _store_json
SELECT object_id, parent_table, column_name, is_primary_key,
       if(json_type(document, '$.table') = 'VARCHAR', document ->> 'table', NULL) AS target_table,
       if(json_type(document, '$.column') = 'VARCHAR', document ->> 'column', NULL) AS target_column
FROM _newest_columns LEFT JOIN _store_json ON text = foreign_key_info
