WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT
        query.vec_id AS query_id,
        candidate.vec_id,
        coalesce(list_sum(list_transform(list_zip(query.vector, candidate.vector), lambda x: x[1] * x[2])), 0) AS score
    FROM vectors AS query
    JOIN vectors AS candidate ON candidate.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score::BIGINT AS score
FROM scored
QUALIFY rank <= 10
