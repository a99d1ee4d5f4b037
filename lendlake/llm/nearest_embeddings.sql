WITH terms AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight)::BIGINT AS score
    FROM terms q JOIN terms c USING (dimension)
    WHERE q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
    GROUP BY q.vec_id, c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
