-- uses: _column_counts, frequent_values
SELECT c.*,
       (SELECT coalesce(sum(round(frequency * 10000 / c.total_rows)), 0) / 100
        FROM frequent_values f
        WHERE f.table_id = c.table_id AND f.ordinal_position = c.ordinal_position
          AND value_rank <= 20) AS top_values_coverage,
       CASE WHEN non_null_count = 0 THEN 'analysis_failed' WHEN null_percentage > 50 THEN 'poor'
            WHEN null_percentage > 20 THEN 'fair' ELSE 'good' END AS data_quality,
       CASE WHEN non_null_count = 0 THEN 'unknown' WHEN cardinality_ratio > 0.95 THEN 'identifier'
            WHEN cardinality_ratio < 0.1 AND distinct_count <= 20 THEN 'categorical'
            WHEN distinct_count <= 10 THEN 'status_or_type' ELSE 'unknown' END AS business_pattern
FROM _column_counts c
