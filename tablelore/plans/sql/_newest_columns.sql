SELECT *,
       lower(regexp_replace(column_name, '[^A-Za-z0-9]', '', 'g')) AS name_stem
FROM stored_columns
WHERE parent_table <> '' AND column_name <> ''
QUALIFY row_number() OVER (
    PARTITION BY parent_table, column_name ORDER BY created_at DESC, object_id DESC) = 1
