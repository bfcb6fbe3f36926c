SELECT table_name,
       EXISTS (FROM stored_datasets d WHERE d.table_name = names.table_name) AS dataset_found,
       least(count(parent_table), 10)::INT AS columns_found,
       count(parent_table) AS columns_total,
       count(*) FILTER (ends_with('.' || parent_table, '.' || table_name)) AS columns_exact
FROM (SELECT DISTINCT table_name FROM catalog_entries) names
LEFT JOIN stored_columns ON ends_with(parent_table, table_name)
GROUP BY table_name
