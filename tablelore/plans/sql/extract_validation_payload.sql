-- uses: _reply_json
SELECT reply_id, coalesce(whole.text, part.text) AS payload,
       CASE WHEN json_type(payload, '$.validation_status') = 'VARCHAR'
            THEN payload ->> 'validation_status'
            WHEN payload IS NOT NULL THEN 'unknown'
            WHEN span = '' THEN 'COMPLETED' ELSE 'ERROR' END AS validation_status,
       CASE WHEN json_type(payload, '$.overall_quality_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (payload ->> 'overall_quality_score')::DOUBLE END AS validation_score
FROM (SELECT DISTINCT reply_id, reply_text, regexp_extract(reply_text, '(?s)\{.*\}') AS span
      FROM agent_replies WHERE step = 'validation')
LEFT JOIN _reply_json whole ON whole.text = reply_text
LEFT JOIN _reply_json part ON part.text = span
