-- uses: _match_lists
SELECT request_id, (len(of_columns) + len(of_datasets))::INT AS total_patterns_found,
       [x FOR x, i IN names IF list_position(names, x) = i] AS common_business_names,
       [x FOR x, i IN types IF list_position(types, x) = i] AS semantic_type_patterns,
       len([x FOR x IN names IF ' ' IN x AND NOT regexp_matches(x, '(^|[^A-Za-z])[a-z]|[A-Za-z][A-Z]')]) > 0
           AS title_case_with_spaces
FROM (SELECT *, [m.business_name FOR m IN of_columns IF m.business_name <> ''] AS names,
             [m.semantic_type FOR m IN of_columns IF m.semantic_type <> ''] AS types
      FROM _match_lists WHERE search_type = 'pattern_discovery')
