-- uses: _column_counts
SELECT table_id, ordinal_position, column_name, total_rows,
       ordinal_position = min(ordinal_position) OVER (PARTITION BY table_id) AS is_preferred
FROM _column_counts
WHERE total_rows > 0 AND distinct_count = total_rows
