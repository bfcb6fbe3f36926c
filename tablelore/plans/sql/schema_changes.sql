WITH versions AS (
    SELECT *, lag(version_no) OVER (PARTITION BY table_id ORDER BY version_no) AS older_no
    FROM (SELECT DISTINCT table_id, version_no, list_concat(table_columns, partition_keys) AS listed
          FROM catalog_entries)),
typed AS (
    SELECT table_id, version_no, c.col_name AS column_name, arg_min_null(c.col_type, place) AS type
    FROM (SELECT *, unnest(listed) AS c, generate_subscripts(listed, 1) AS place FROM versions)
    WHERE c.col_name IS NOT NULL
    GROUP BY ALL),
newer AS (
    SELECT table_id, version_no, column_name, type AS new_type, true AS in_newer
    FROM typed JOIN versions USING (table_id, version_no) WHERE older_no IS NOT NULL),
older AS (
    SELECT v.table_id, v.version_no, column_name, type AS old_type, true AS in_older
    FROM typed t JOIN versions v ON v.table_id = t.table_id AND v.older_no = t.version_no)
SELECT table_id, version_no, column_name,
       CASE WHEN in_older IS NULL THEN 'added' WHEN in_newer IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change_kind,
       old_type, new_type
FROM newer FULL JOIN older USING (table_id, version_no, column_name)
WHERE in_older IS NULL OR in_newer IS NULL OR old_type IS DISTINCT FROM new_type
