-- uses: _catalog, _newest_columns, warehouse_profile
SELECT table_schema, count(DISTINCT table_id) AS table_count,
       count(DISTINCT table_id) FILTER (parent_table IN (SELECT full_table_name FROM stored_datasets))
           AS described_tables,
       count(*) AS column_count, count(nullif(description, '')) AS described_columns,
       round(described_columns * 10000 / column_count) / 100 AS coverage_percentage,
       count(*) FILTER (data_quality = 'poor') AS poor_columns,
       count(*) FILTER (data_quality = 'analysis_failed') AS failed_columns
FROM _catalog NATURAL JOIN warehouse_profile
LEFT JOIN _newest_columns USING (parent_table, column_name)
GROUP BY table_schema
