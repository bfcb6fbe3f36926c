-- uses: _listed_values
SELECT table_id, ordinal_position, column_name, value_rank, cell_value,
       list_sort(list_distinct(list_concat(
           [cell_value],
           CASE WHEN 'state' IN name THEN synonyms
                WHEN 'city' IN name
                THEN [lower(cell_value), cell_value || ' branch', cell_value || ' office']
                WHEN 'name' IN name THEN regexp_extract_all(lower(cell_value), '[^[:space:]]+')
           END))) AS terms
FROM _listed_values
