-- uses: _value_looks
SELECT table_id, ordinal_position, column_name, coalesce(value_type, 'mixed') AS value_type,
       has_numeric IS TRUE AS has_numeric, has_dates IS TRUE AS has_dates,
       has_codes IS TRUE AS has_codes, coalesce(typical_length, 0) AS typical_length
FROM schema_columns
LEFT JOIN (FROM _value_looks WHERE scope = 'table') USING (table_id, ordinal_position)
