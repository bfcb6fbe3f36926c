-- uses: catalog_columns
SELECT * REPLACE (
    [{'column_name': c.column_name, 'data_type': c.data_type, 'is_nullable': c.is_nullable}
     FOR c IN table_columns] AS table_columns)
FROM catalog_columns
