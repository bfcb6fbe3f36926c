-- uses: _catalog, _cells
WITH real AS (
    SELECT DISTINCT parent_table, column_name, cell_value, true AS is_found
    FROM _catalog JOIN _cells USING (table_id, ordinal_position, column_name)),
claims AS (
    SELECT object_id, parent_table, column_name,
           unnest(list_append(list_distinct(sample_values), NULL)) AS cell_value
    FROM stored_columns)
SELECT object_id,
       CASE WHEN is_real IS NULL THEN 'unknown_column' WHEN count(cell_value) = 0 THEN 'no_samples'
            WHEN count(is_found) = count(cell_value) THEN 'all_found'
            ELSE 'some_missing' END AS status,
       count(cell_value)::INT AS sample_count, count(is_found)::INT AS found_count,
       found_count / nullif(sample_count, 0) AS found_share,
       list_sort(list_distinct(list(if(is_found, NULL, cell_value)))) AS missing_values
FROM claims
LEFT JOIN real USING (parent_table, column_name, cell_value)
LEFT JOIN (SELECT DISTINCT parent_table, column_name, true AS is_real FROM _catalog)
    USING (parent_table, column_name)
GROUP BY object_id, is_real
