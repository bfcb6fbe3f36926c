SELECT *,
       CASE WHEN regexp_matches(lower(column_name), 'crew|team|worker') THEN 'crew_operations'
            WHEN regexp_matches(lower(column_name), 'rate|cost|price|revenue') THEN 'financial_metrics'
            WHEN regexp_matches(lower(column_name), 'location|branch|city|state')
            THEN 'geographic_operations'
            WHEN regexp_matches(lower(column_name), 'status|stage|step') THEN 'workflow_tracking'
       END AS context
FROM schema_columns
