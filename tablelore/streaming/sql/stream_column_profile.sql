-- uses: warehouse_profile
SELECT * EXCLUDE (cardinality_ratio, top_values_coverage, business_pattern)
FROM warehouse_profile
WHERE total_rows > 0
