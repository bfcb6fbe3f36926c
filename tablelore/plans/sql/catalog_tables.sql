-- uses: _current_tables
SELECT database_name, count(*) AS table_count, list(table_name ORDER BY table_name) AS table_names
FROM _current_tables
GROUP BY ALL
