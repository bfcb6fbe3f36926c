-- uses: value_distribution
SELECT column_name, total_rows, non_null_count, distinct_count,
       round((total_rows - non_null_count) * 10000 / total_rows) / 100 AS null_percentage,
       round(distinct_count * 10000 / nullif(non_null_count, 0)) / 10000 AS cardinality_ratio,
       least(distinct_count, 20)::INT AS value_count,
       coalesce(coverage, 0) AS top_values_coverage,
       CASE WHEN non_null_count = 0 THEN 'analysis_failed' WHEN null_percentage > 50 THEN 'poor'
            WHEN null_percentage > 20 THEN 'fair' ELSE 'good' END AS data_quality,
       CASE WHEN non_null_count = 0 THEN 'unknown' WHEN cardinality_ratio > 0.95 THEN 'identifier'
            WHEN cardinality_ratio < 0.1 AND distinct_count <= 20 THEN 'categorical'
            WHEN distinct_count <= 10 THEN 'status_or_type' ELSE 'unknown' END AS business_pattern,
       if(business_pattern = 'unknown', 'medium', 'high') AS analytical_utility
FROM (SELECT column_name, count(*) AS total_rows, count(cell) AS non_null_count,
             count(DISTINCT cell) AS distinct_count
      FROM _move_cells GROUP BY ALL)
LEFT JOIN (SELECT column_name, round(sum(percentage), 2) AS coverage
           FROM value_distribution GROUP BY ALL) USING (column_name)
