-- uses: _catalog, frequent_values
SELECT f.*, lower(f.column_name) AS name, parent_table ILIKE '%branch%' AS is_branch_table,
       states.meaning AS state_meaning, states.synonyms, cities.meaning AS city_meaning
FROM frequent_values f
JOIN _catalog USING (table_id, ordinal_position)
LEFT JOIN (FROM glossary WHERE kind = 'state') states ON states.code = cell_value
LEFT JOIN (FROM glossary WHERE kind = 'city') cities ON cities.code = lower(cell_value)
WHERE cell_value <> ''
