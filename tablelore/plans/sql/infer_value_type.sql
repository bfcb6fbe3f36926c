-- uses: _cells
WITH kinds AS (
    SELECT table_id, ordinal_position,
           CASE WHEN coalesce(cell_value, '') = '' THEN 0
                WHEN regexp_full_match(cell_value, '[0-9]+') THEN 1
                WHEN regexp_full_match(cell_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN 2 ELSE 3 END AS kind
    FROM _cells)
SELECT table_id, ordinal_position, column_name,
       count(*) FILTER (kind = 0) AS null_cells, count(*) FILTER (kind = 1) AS int_cells,
       count(*) FILTER (kind = 2) AS float_cells, count(*) FILTER (kind = 3) AS string_cells,
       ['null', 'int', 'float', 'string'][coalesce(max(kind), 0) + 1] AS inferred_type,
       (string_cells > 0 AND (lower(data_type) IN ('int', 'integer', 'bigint', 'double')
                              OR data_type ILIKE 'decimal%')) IS TRUE AS conflicts
FROM schema_columns LEFT JOIN kinds USING (table_id, ordinal_position)
GROUP BY table_id, ordinal_position, column_name, data_type
