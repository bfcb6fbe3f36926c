-- The strict ones of the replies and of their spans between braces.
SELECT text, text::JSON AS document
FROM (SELECT reply_text FROM agent_replies
      UNION SELECT regexp_extract(reply_text, '(?s)\{.*\}') FROM agent_replies) texts(text)
WHERE CASE WHEN json_valid(text) THEN
    NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
    AND len(json_keys(text)) = list_unique(json_keys(text)) END
