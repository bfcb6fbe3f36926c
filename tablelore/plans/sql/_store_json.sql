-- The strict ones of the store's JSON texts. DuckDB itself accepts more than the standard does.
SELECT text, text::JSON AS document
FROM (SELECT answerable_questions FROM stored_datasets
      UNION SELECT llm_hints FROM stored_datasets
      UNION SELECT foreign_key_info FROM stored_columns) texts(text)
WHERE CASE WHEN json_valid(text) THEN
    NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
    AND len(json_keys(text)) = list_unique(json_keys(text)) END
