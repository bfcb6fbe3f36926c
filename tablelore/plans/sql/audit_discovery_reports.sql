-- uses: _latest_replies, _reply_json, _column_counts
WITH claims AS (
    SELECT run_id, table_id, unnest(json_keys(document, '$.column_details')) AS column_name,
           unnest(json_extract(document, '$.column_details.*')) AS entry
    FROM _latest_replies JOIN _reply_json ON text = regexp_extract(reply_text, '(?s)\{.*\}')
    WHERE step = 'discovery'),
facts AS (
    FROM _column_counts
    QUALIFY row_number() OVER (PARTITION BY table_id, column_name ORDER BY ordinal_position) = 1)
SELECT run_id, table_id, column_name,
       CASE WHEN json_type(entry, '$.statistics.null_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (entry ->> '$.statistics.null_percentage')::DOUBLE END AS claimed,
       null_percentage AS actual,
       CASE WHEN ordinal_position IS NULL THEN 'unknown_column'
            WHEN claimed IS NULL OR actual IS NULL THEN 'unchecked'
            WHEN abs(claimed - actual) <= 5 + 1e-11 THEN 'close' ELSE 'off' END AS verdict
FROM claims LEFT JOIN facts USING (table_id, column_name)
