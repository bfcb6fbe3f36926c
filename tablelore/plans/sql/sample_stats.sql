-- uses: sample_hash
SELECT table_id, ordinal_position, column_name,
       count(row_id) AS total_samples, count(cell) AS non_null_samples,
       count(DISTINCT cell) AS distinct_values,
       round((total_samples - non_null_samples) * 10000 / nullif(total_samples, 0)) / 100
           AS null_percentage,
       round(distinct_values * 10000 / nullif(non_null_samples, 0)) / 10000 AS cardinality_ratio,
       list_sort(list_distinct(list(cell)))[:if(distinct_values <= 20, 20, 10)] AS sample_values
FROM (SELECT *, nullif(cells[ordinal_position], '') AS cell
      FROM schema_columns LEFT JOIN sample_hash USING (table_id))
GROUP BY table_id, ordinal_position, column_name
