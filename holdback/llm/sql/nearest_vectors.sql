WITH scaled AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, coalesce(list_sum(list_transform(
               list_zip(query.vector, other.vector), lambda pair: pair[1] * pair[2]
           )), 0)::BIGINT AS score
    FROM scaled query JOIN scaled other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
