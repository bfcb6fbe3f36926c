-- uses: pk_candidates
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY table_id, ordinal_position) AS child_values
    FROM (SELECT DISTINCT table_schema, table_id, ordinal_position, cell_value
          FROM _cells JOIN schema_columns USING (table_id, ordinal_position) WHERE cell_value <> ''))
SELECT c.table_id AS child_table_id, c.ordinal_position AS child_position,
       p.table_id AS parent_table_id, p.ordinal_position AS parent_position,
       c.child_values, count(*) AS shared_values, count(*) / c.child_values AS inclusion
FROM held c
JOIN (FROM held SEMI JOIN pk_candidates USING (table_id, ordinal_position)) p
    USING (table_schema, cell_value)
WHERE c.child_values >= 5 AND (c.table_id <> p.table_id OR c.ordinal_position <> p.ordinal_position)
GROUP BY c.table_id, c.ordinal_position, p.table_id, p.ordinal_position, c.child_values
HAVING count(*) >= 0.9 * c.child_values
