-- Every query is scored against every other usable vector.
WITH quantized AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, d.weights)]), 0) AS score
    FROM quantized q JOIN quantized d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
