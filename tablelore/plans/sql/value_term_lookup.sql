-- uses: _requests, searchable_terms
WITH hits AS (
    SELECT DISTINCT table_id, ordinal_position, value_rank, cell_value, frequency,
           array_to_string(regexp_extract_all(lower(raw_term), '[\pL\p{Nd}]+'), ' ') AS term
    FROM (SELECT *, unnest(terms) AS raw_term FROM searchable_terms NATURAL JOIN frequent_values)),
best AS (
    SELECT term, count(DISTINCT (table_id, ordinal_position)) OVER (PARTITION BY term) AS column_count,
           table_id, ordinal_position, cell_value, frequency
    FROM hits WHERE length(term) > 1
    QUALIFY row_number() OVER (
        PARTITION BY term ORDER BY frequency DESC, table_id, ordinal_position, value_rank) = 1),
texts AS (
    SELECT request_id,
           ' ' || array_to_string(regexp_extract_all(lower(search_context), '[\pL\p{Nd}]+'), ' ') || ' '
               AS words
    FROM _requests)
SELECT request_id, best.* FROM texts JOIN best ON contains(words, ' ' || term || ' ')
