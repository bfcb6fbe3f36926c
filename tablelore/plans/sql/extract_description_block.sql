-- uses: _latest_replies
SELECT run_id, table_id,
       CASE WHEN regexp_matches(d.reply_text, '(?s)```yaml.*```') THEN 'fence'
            WHEN contains(d.reply_text, 'DatasetMetadata:') THEN 'marker'
            WHEN contains(v.reply_text, 'DatasetMetadata:') THEN 'final_reply'
            ELSE 'none' END AS found_by,
       trim(CASE found_by
                WHEN 'fence' THEN regexp_extract(d.reply_text, '(?s)```yaml(.*?)```', 1)
                WHEN 'marker' THEN regexp_extract(d.reply_text, '(?s)DatasetMetadata:.*')
                WHEN 'final_reply' THEN regexp_extract(v.reply_text, '(?s)DatasetMetadata:.*')
                ELSE '' END, E' \t\r\n') AS yaml_text
FROM (FROM _latest_replies WHERE step = 'description') d
LEFT JOIN (FROM _latest_replies WHERE step = 'validation') v USING (run_id, table_id)
