WITH sizes AS (
    SELECT 'DatasetMetadata' AS collection, count(*) AS object_count,
           count(DISTINCT nullif(full_table_name, '')) AS table_count,
           [min(object_id), max(object_id)] AS ends
    FROM stored_datasets
    UNION ALL
    SELECT 'Column', count(*), count(DISTINCT nullif(parent_table, '')), [min(object_id), max(object_id)]
    FROM stored_columns)
SELECT collection, object_count, object_count > 0 AS has_data, table_count,
       sum(object_count) OVER () = 0 AS cold_start, list_sort(list_distinct(ends)) AS preview_ids
FROM sizes
