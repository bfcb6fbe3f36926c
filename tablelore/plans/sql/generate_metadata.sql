-- uses: _current_tables, extract_description_block, extract_validation_payload
SELECT run_id, table_id, if(yaml_text IS NULL, 'failed', 'success') AS status,
       full_table_name, columns_count, validation_status, validation_score,
       CASE WHEN yaml_text IS NULL THEN 0 WHEN yaml_text = '' THEN 1 ELSE 2 END AS files_saved,
       (validation_status = 'APPROVED') IS TRUE AS ready
FROM (SELECT DISTINCT run_id, table_id FROM agent_replies)
LEFT JOIN (FROM _latest_replies
           JOIN extract_validation_payload USING (reply_id)
           JOIN extract_description_block USING (run_id, table_id)
           JOIN _current_tables USING (table_id)) USING (run_id, table_id)
