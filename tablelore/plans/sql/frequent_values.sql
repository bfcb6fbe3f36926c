-- uses: _cells
SELECT table_id, ordinal_position, column_name,
       row_number() OVER (PARTITION BY table_id, ordinal_position
                          ORDER BY count(*) DESC, cell_value)::INT AS value_rank,
       cell_value, count(*) AS frequency
FROM _cells
WHERE cell_value IS NOT NULL
GROUP BY table_id, ordinal_position, column_name, cell_value
QUALIFY value_rank <= 50
