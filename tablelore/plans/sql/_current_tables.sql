SELECT *,
       database_name || '.' || table_name AS full_table_name,
       coalesce(update_time, create_time) AS changed_at,
       coalesce(table_params.table_comment, '') AS description,
       coalesce(list_count(table_columns), 0)::INT AS columns_count
FROM catalog_entries
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY version_no DESC) = 1
