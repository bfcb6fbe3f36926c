-- uses: _requests
WITH tokens AS (
    SELECT is_request, id, lower(unnest(regexp_extract_all(text, '\w+'))) AS token
    FROM (SELECT true, request_id, search_context FROM _requests
          UNION ALL
          SELECT false, object_id, concat_ws(' ', description, business_name, semantic_type)
          FROM stored_columns) texts(is_request, id, text)),
weights AS (
    SELECT *, count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY is_request, id)) AS weight
    FROM tokens GROUP BY is_request, id, token),
pairs AS (
    SELECT asked.id AS request_id, held.id AS object_id,
           round(sum(asked.weight * held.weight), 9)::DECIMAL(10, 9) AS similarity
    FROM weights asked JOIN weights held USING (token)
    WHERE asked.is_request AND NOT held.is_request
    GROUP BY ALL)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, object_id)::INT AS match_rank,
       object_id, round(similarity, 3)::DOUBLE AS similarity_score
FROM pairs
WHERE similarity > 0.6
QUALIFY match_rank <= 8
