-- uses: _catalog, fk_discovery
WITH named AS (
    SELECT *, lower(regexp_replace(column_name, '[^A-Za-z0-9]', '', 'g')) AS stem FROM _catalog)
SELECT c.table_id, c.ordinal_position, c.column_name,
       json_object('table', p.parent_table, 'column', p.column_name)::VARCHAR AS foreign_key_info,
       inclusion, c.stem = p.stem AND c.stem <> '' AS names_agree
FROM fk_discovery
JOIN named c ON c.table_id = child_table_id AND c.ordinal_position = child_position
JOIN named p ON p.table_id = parent_table_id AND p.ordinal_position = parent_position
QUALIFY row_number() OVER (
    PARTITION BY child_table_id, child_position
    ORDER BY names_agree DESC, inclusion DESC, parent_table_id, parent_position) = 1
