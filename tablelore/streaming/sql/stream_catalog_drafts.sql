-- uses: _current_tables
SELECT table_id, version_no, full_table_name, description, columns_count, versions_seen
FROM _current_tables
JOIN (SELECT table_id, count(DISTINCT version_no) AS versions_seen
      FROM catalog_entries GROUP BY ALL) USING (table_id)
