-- uses: _declared_keys
WITH RECURSIVE links AS (
    SELECT DISTINCT parent_table, target_table FROM _declared_keys WHERE target_table <> ''),
walks(from_table, to_table, hops, next_table) AS (
    SELECT parent_table, target_table, 1, target_table FROM links
    UNION
    SELECT from_table, target_table, hops + 1, next_table
    FROM walks JOIN links ON parent_table = to_table
    WHERE hops < (SELECT count(DISTINCT parent_table) FROM links))
SELECT * FROM walks
WHERE from_table <> to_table
QUALIFY row_number() OVER (PARTITION BY from_table, to_table ORDER BY hops, next_table) = 1
