-- uses: warehouse_profile
SELECT table_id, ordinal_position, column_name, data_quality, business_pattern,
       if(business_pattern = 'unknown', 'medium', 'high') AS analytical_utility,
       [advice FOR advice IN [
            CASE data_quality
                WHEN 'poor' THEN 'High null percentage - investigate data completeness'
                WHEN 'fair' THEN 'Moderate null percentage - consider data validation' END,
            CASE business_pattern
                WHEN 'identifier'
                THEN 'High cardinality suggests unique identifier - useful for joins'
                WHEN 'categorical'
                THEN 'Low cardinality suggests categorical data - good for grouping and filtering'
                WHEN 'status_or_type'
                THEN 'Limited distinct values suggest status or type field' END,
            CASE WHEN top_values_coverage > 80
                THEN 'Top values represent most data - good for analysis' END]
        IF advice IS NOT NULL] AS recommendations
FROM warehouse_profile
