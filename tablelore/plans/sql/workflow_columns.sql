-- uses: _column_contexts, _column_counts, frequent_values
SELECT table_id, ordinal_position, column_name, cell_value, frequency,
       round(frequency * 10000 / total_rows) / 100 AS percentage
FROM _column_contexts NATURAL JOIN _column_counts NATURAL JOIN frequent_values
WHERE context = 'workflow_tracking'
  AND (distinct_count <= 10 OR distinct_count <= 20 AND cardinality_ratio < 0.1)
