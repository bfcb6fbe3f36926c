-- uses: _match_lists
WITH items AS (
    SELECT request_id, len(of_columns) + len(of_datasets) AS found,
           [m.business_name FOR m IN of_columns IF m.business_name <> ''] AS names,
           [m.semantic_type FOR m IN of_columns IF m.semantic_type <> ''] AS types,
           [m.description FOR m IN of_columns] || [m.description FOR m IN of_datasets] AS texts
    FROM _match_lists)
SELECT request_id, [advice FOR advice IN [
    'Use similar business naming patterns: ' || list_aggregate(names[:3], 'string_agg', ', '),
    'Consider these semantic types for similar data: '
        || list_aggregate(list_sort(list_distinct(types)), 'string_agg', ', '),
    'Maintain description style consistent with existing metadata (avg '
        || floor(list_avg([len(regexp_extract_all(t, '[^[:space:]]+')) FOR t IN texts IF t <> '']))::INT
        || ' words)',
    CASE WHEN found = 0
         THEN 'No existing patterns found - establish new metadata standards for this data type'
         WHEN found >= 3
         THEN 'Strong existing patterns found - prioritize consistency with established metadata'
         ELSE 'Limited existing patterns - balance consistency with optimal metadata for this specific data'
    END] IF advice IS NOT NULL] AS guidance
FROM items
