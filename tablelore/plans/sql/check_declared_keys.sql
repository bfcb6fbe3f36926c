-- uses: _catalog, _declared_keys, _column_counts
WITH places AS (
    FROM _catalog NATURAL JOIN _column_counts
    QUALIFY row_number() OVER (
        PARTITION BY parent_table, column_name ORDER BY table_id, ordinal_position) = 1),
claims AS (
    SELECT object_id, 'primary' AS claim, total_rows, total_rows - distinct_count AS violations
    FROM _declared_keys LEFT JOIN places USING (parent_table, column_name)
    WHERE is_primary_key
    UNION ALL
    SELECT object_id, 'foreign', if(far.table_id IS NULL, NULL, own.total_rows),
           (SELECT count(*) FROM _cells c
            WHERE c.table_id = own.table_id AND c.ordinal_position = own.ordinal_position
              AND c.cell_value IS NOT NULL
              AND NOT EXISTS (
                  FROM _cells t
                  WHERE t.table_id = far.table_id AND t.ordinal_position = far.ordinal_position
                    AND t.cell_value = c.cell_value))
    FROM _declared_keys
    LEFT JOIN places own USING (parent_table, column_name)
    LEFT JOIN places far ON far.parent_table = target_table AND far.column_name = target_column
    WHERE target_table IS NOT NULL AND target_column IS NOT NULL)
SELECT object_id, claim, total_rows, if(total_rows IS NULL, NULL, violations) AS violations,
       CASE WHEN total_rows IS NULL THEN 'unresolved' WHEN violations = 0 THEN 'holds'
            ELSE 'broken' END AS verdict
FROM claims
