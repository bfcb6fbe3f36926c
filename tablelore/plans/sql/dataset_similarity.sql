-- uses: _similarities, _store_json
SELECT request_id, match_rank, object_id, round(similarity, 3)::DOUBLE AS similarity_score,
       coalesce(table_name, '') AS table_name, coalesce(description, '') AS description,
       coalesce(data_owner, '') AS data_owner, coalesce(source_system, '') AS source_system,
       if(list_distinct(json_type(document, '$[*]')) = ['VARCHAR'], document ->> '$[*]', [])
           AS answerable_questions
FROM _similarities JOIN _requests USING (request_id) JOIN stored_datasets USING (object_id)
LEFT JOIN _store_json ON text = stored_datasets.answerable_questions
WHERE kind = 'dataset' AND match_rank <= 5 AND search_type IS DISTINCT FROM 'column_similarity'
