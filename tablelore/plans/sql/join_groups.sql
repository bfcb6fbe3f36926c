-- uses: _declared_keys
WITH RECURSIVE links(near, far) AS (
    SELECT parent_table, target_table FROM _declared_keys WHERE target_table <> ''
    UNION SELECT target_table, parent_table FROM _declared_keys WHERE target_table <> ''
    UNION SELECT parent_table, parent_table FROM _declared_keys),
reach(full_table_name, near) AS (
    SELECT near, near FROM links
    UNION SELECT full_table_name, far FROM reach JOIN links USING (near))
SELECT full_table_name, min(near) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
