-- uses: _column_contexts
SELECT table_id, context, count(*)::INT AS column_count,
       list(column_name ORDER BY ordinal_position) AS column_names
FROM _column_contexts
WHERE context IS NOT NULL
GROUP BY ALL
