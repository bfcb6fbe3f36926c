-- uses: _catalog
WITH listed AS (
    SELECT lower(parent_table) AS full_table_name, lower(column_name) AS name, table_id,
           lower(data_type) AS type
    FROM _catalog
    QUALIFY row_number() OVER (
        PARTITION BY full_table_name, name ORDER BY table_id, ordinal_position) = 1),
described AS (
    SELECT lower(if('.' IN parent_table, '', 'haul_core.') || parent_table) AS full_table_name,
           lower(column_name) AS name, object_id, lower(data_type) AS type
    FROM stored_columns WHERE parent_table <> '' AND column_name <> ''
    QUALIFY row_number() OVER (
        PARTITION BY full_table_name, name ORDER BY created_at DESC, object_id DESC) = 1)
SELECT full_table_name, name AS column_name, table_id, object_id,
       CASE WHEN object_id IS NULL THEN 'undescribed' WHEN table_id IS NULL THEN 'orphan'
            WHEN list_sort([listed.type, described.type]) IN (['string', 'varchar'], ['int', 'integer'])
            THEN 'ok'
            WHEN listed.type <> described.type THEN 'type_differs' ELSE 'ok' END AS status
FROM listed FULL JOIN described USING (full_table_name, name)
