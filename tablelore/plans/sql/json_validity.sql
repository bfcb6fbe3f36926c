-- uses: _store_json
SELECT field, object_id,
       CASE WHEN text IS NULL THEN 'missing' WHEN document IS NULL THEN 'invalid'
            WHEN json_type(document) IN ('ARRAY', 'OBJECT') THEN lower(json_type(document))
            ELSE 'scalar' END AS shape,
       CASE shape WHEN 'array' THEN json_array_length(document)::INT
                  WHEN 'object' THEN len(json_keys(document))::INT END AS member_count,
       shape = if(field = 'answerable_questions', 'array', 'object') AS proper
FROM (SELECT 'answerable_questions', object_id, answerable_questions FROM stored_datasets
      UNION ALL SELECT 'llm_hints', object_id, llm_hints FROM stored_datasets
      UNION ALL SELECT 'foreign_key_info', object_id, foreign_key_info FROM stored_columns
     ) fields(field, object_id, text)
LEFT JOIN _store_json USING (text)
