-- uses: column_profile
SELECT column_name, total_rows, non_null_count, distinct_count,
       coalesce(frequency, 0) AS top_frequency, total_rows - non_null_count AS null_count,
       null_percentage, round(non_null_count * 10000 / total_rows) / 10000 AS non_null_ratio,
       cardinality_ratio, data_quality
FROM column_profile LEFT JOIN (FROM value_distribution WHERE value_rank = 1) USING (column_name)
