-- uses: _requests
WITH vectors AS (
    SELECT kind, id, embedding::DOUBLE[] AS vector
    FROM (SELECT 'request', request_id, embedding FROM _requests
          UNION ALL SELECT 'column', object_id, embedding FROM stored_columns
          UNION ALL SELECT 'dataset', object_id, embedding FROM stored_datasets) found(kind, id, embedding)
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0)
SELECT asked.id AS request_id, held.kind, held.id AS object_id,
       round(list_cosine_similarity(asked.vector, held.vector), 9)::DECIMAL(10, 9) AS similarity,
       row_number() OVER (PARTITION BY asked.id, held.kind
                          ORDER BY similarity DESC, held.id)::INT AS match_rank
FROM (FROM vectors WHERE kind = 'request') asked, (FROM vectors WHERE kind <> 'request') held
WHERE similarity > 0.5
