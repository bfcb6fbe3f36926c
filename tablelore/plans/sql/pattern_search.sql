-- uses: _match_lists
SELECT request_id, search_type,
       if(EXISTS (FROM stored_columns) OR EXISTS (FROM stored_datasets), 'patterns_found', 'cold_start')
           AS status,
       [m.object_id FOR m IN of_columns] AS column_ids,
       [m.object_id FOR m IN of_datasets] AS dataset_ids,
       (len(of_columns) + len(of_datasets))::INT AS pattern_count,
       CASE WHEN pattern_count = 0 THEN 'none' WHEN pattern_count < 3 THEN 'limited'
            ELSE 'strong' END AS strength
FROM _match_lists
