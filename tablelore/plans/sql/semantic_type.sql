-- uses: _column_contexts, warehouse_profile, value_patterns
SELECT table_id, ordinal_position, column_name,
       coalesce(by_name, by_values, 'general') AS semantic_type,
       CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_values IS NOT NULL THEN 'values'
            ELSE 'default' END AS decided_by
FROM (SELECT *,
             CASE WHEN context = 'crew_operations' THEN 'operational_metric'
                  WHEN context = 'financial_metrics' THEN 'financial_amount'
                  WHEN context = 'geographic_operations' THEN 'geographic_identifier'
                  WHEN context = 'workflow_tracking' THEN 'workflow_status'
                  WHEN column_name ILIKE '%cust%' THEN 'customer_attribute' END AS by_name,
             CASE WHEN business_pattern = 'identifier' THEN NULL
                  WHEN value_type = 'numeric' THEN 'operational_metric'
                  WHEN value_type IN ('categorical_code', 'categorical')
                  THEN 'service_classification' END AS by_values
      FROM _column_contexts NATURAL JOIN warehouse_profile NATURAL JOIN value_patterns)
