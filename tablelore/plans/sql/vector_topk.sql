WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0)
SELECT a.vec_id, b.vec_id AS neighbour_id,
       round(list_cosine_similarity(a.vector, b.vector), 9) AS similarity,
       row_number() OVER (PARTITION BY a.vec_id ORDER BY similarity DESC, b.vec_id)::INT AS match_rank
FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
WHERE similarity > 0.25
QUALIFY match_rank <= 8
