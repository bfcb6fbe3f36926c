-- uses: value_meaning, searchable_terms
WITH pooled AS (
    SELECT table_id, ordinal_position, unnest(list_append(terms, business_meaning)) AS term
    FROM value_meaning NATURAL JOIN searchable_terms WHERE value_rank <= 10
    UNION ALL
    SELECT table_id, ordinal_position, unnest(
        CASE WHEN column_name ILIKE '%state%' THEN ['state location', 'geographic region', 'territory']
             WHEN column_name ILIKE '%city%' THEN ['city location', 'branch city', 'urban area']
             WHEN column_name ILIKE '%active%'
             THEN ['operational status', 'branch status', 'active inactive'] END)
    FROM schema_columns)
SELECT table_id, ordinal_position, column_name,
       list_sort(list_distinct(list(if(length(term) > 1, lower(term), NULL))))[:20] AS query_ready_terms
FROM schema_columns
LEFT JOIN (SELECT * REPLACE (trim(term, E' \t\r\n') AS term) FROM pooled)
    USING (table_id, ordinal_position)
GROUP BY table_id, ordinal_position, column_name
