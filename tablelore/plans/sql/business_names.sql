-- uses: readable_names, _reply_json
WITH replies AS (
    SELECT table_id, column_name, regexp_extract(reply_text, '(?s)\{.*\}') AS text
    FROM agent_replies WHERE step = 'name'
    QUALIFY row_number() OVER (
        PARTITION BY table_id, column_name ORDER BY replied_at DESC, reply_id DESC) = 1)
SELECT table_id, ordinal_position, column_name,
       if(json_type(document, '$.business_name') = 'VARCHAR', document ->> 'business_name', readable_name)
           AS business_name,
       CASE WHEN json_type(document, '$.confidence') = 'VARCHAR' THEN document ->> 'confidence'
            WHEN text = '' THEN 'low' ELSE 'medium' END AS confidence,
       if(list_distinct(json_type(document, '$.alternatives[*]')) = ['VARCHAR'],
          document ->> '$.alternatives[*]', []) AS alternatives,
       if(json_type(document, '$.business_name') = 'VARCHAR', 'model', 'rule') AS name_source
FROM readable_names
LEFT JOIN replies USING (table_id, column_name)
LEFT JOIN _reply_json USING (text)
