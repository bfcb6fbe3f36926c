-- uses: _cells
SELECT table_id, ordinal_position, column_name, count(row_id) AS total_rows,
       count(cell_value) AS non_null_count, count(DISTINCT cell_value) AS distinct_count,
       round((total_rows - non_null_count) * 10000 / nullif(total_rows, 0)) / 100 AS null_percentage,
       round(distinct_count * 10000 / nullif(non_null_count, 0)) / 10000 AS cardinality_ratio
FROM schema_columns LEFT JOIN _cells USING (table_id, ordinal_position, column_name)
GROUP BY table_id, ordinal_position, column_name
